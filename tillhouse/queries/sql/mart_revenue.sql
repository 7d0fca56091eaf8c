WITH {shared/mart_orders},
{shared/mart_revenue}
SELECT * FROM mart_revenue ORDER BY revenue_date DESC NULLS LAST
