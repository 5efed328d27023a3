"""Jobs for each site's paginated staff API: fetching with retries, salary imputation, reports."""
