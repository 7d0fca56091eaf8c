WITH {shared/mart_orders},
{shared/mart_revenue},
results (rule_name, row_count, failing_rows, observed_min) AS (
    SELECT 'revenue_date_not_null', count(*), count(*) - count(revenue_date), NULL FROM mart_revenue
    UNION ALL
    SELECT 'net_revenue_between', count(*), count(*) FILTER (cents < 0), min(cents)
    FROM (SELECT round(net_revenue, 2) AS cents FROM mart_revenue)
)
SELECT *, failing_rows = 0 AS passed FROM results
