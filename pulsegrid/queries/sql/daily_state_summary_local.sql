WITH scored AS {scored_local_minutes}
SELECT * FROM {state_totals}
