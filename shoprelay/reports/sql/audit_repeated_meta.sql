SELECT *, latest_value IS DISTINCT FROM greatest_value AS rules_disagree
FROM meta_values WHERE n_rows > 1
