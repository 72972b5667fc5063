import pytest

from quarry.plans import sales, sales_sql
from conftest import assert_same_rows

CASES = [
    (sales.sales_top_products, sales_sql.TOP_PRODUCTS_SQL),
    (sales.sales_category_contribution, sales_sql.CATEGORY_CONTRIBUTION_SQL),
    (sales.sales_never_ordered, sales_sql.NEVER_ORDERED_SQL),
    (sales.sales_monthly_trend, sales_sql.MONTHLY_TREND_SQL),
    (sales.sales_best_category_by_state, sales_sql.BEST_CATEGORY_BY_STATE_SQL),
    (sales.sales_lifetime_spend, sales_sql.LIFETIME_SPEND_SQL),
    (sales.sales_shipping_delays, sales_sql.SHIPPING_DELAYS_SQL),
    (sales.sales_payment_rates, sales_sql.PAYMENT_RATES_SQL),
    (sales.sales_top_sellers, sales_sql.TOP_SELLERS_SQL),
    (sales.sales_profit_margin, sales_sql.PROFIT_MARGIN_SQL),
    (sales.sales_inactive_sellers, sales_sql.INACTIVE_SELLERS_SQL),
    (sales.sales_top_customers_by_state, sales_sql.TOP_CUSTOMERS_BY_STATE_SQL),
    (sales.sales_returning_rate, sales_sql.RETURNING_RATE_SQL),
    (sales.sales_churn_rate, sales_sql.CHURN_RATE_SQL),
    (sales.sales_orders_above_mean, sales_sql.ORDERS_ABOVE_MEAN_SQL),
    (sales.sales_lines_table, sales_sql.SALES_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_report_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root)


def test_top_products_order(spark, root):
    rows = sales.sales_top_products(spark, root).collect()
    assert len(rows) == 10
    revs = [r.revenue for r in rows]
    assert revs == sorted(revs, reverse=True)
