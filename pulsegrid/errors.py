"""Exceptions and warnings for input validation and model fitting."""


class InvalidInputError(ValueError):
    """An input table is empty, or is missing a required column or sensor."""


class ConvergenceWarning(RuntimeWarning):
    """An iterative fit reached its iteration limit before converging."""
