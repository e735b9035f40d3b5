WITH scored AS {scored_minutes}
SELECT * FROM {state_totals}
