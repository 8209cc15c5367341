"""DuckDB SQL equivalents of the cost-of-living jobs."""

CITY_PRICES = """
WITH lists AS (
    SELECT city, TRY_CAST(TRY_CAST(doc AS JSON) AS MAP(VARCHAR, JSON))[city]::JSON[] AS sections FROM city_docs
), sections AS (
    SELECT city, unnest(sections) AS section, generate_subscripts(sections, 1) AS section_no FROM lists
), categories AS (
    SELECT city, section_no, unnest(map_entries(section::MAP(VARCHAR, JSON[]))) AS named,
           generate_subscripts(json_keys(section), 1) AS category_no
    FROM sections
), entries AS (
    SELECT city, section_no, category_no, named.key AS category, unnest(named.value) AS entry,
           generate_subscripts(named.value, 1) AS place
    FROM categories
)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY section_no, category_no, place))::INT AS entry_no,
       if(category = 'Rent Per Month', 'rent', 'consumer') AS basket, category,
       entry ->> 'Type' AS item_type,
       CASE WHEN json_type(entry, 'Cost') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (entry ->> 'Cost')::DOUBLE END AS cost,
       entry ->> 'Range' AS price_range
FROM entries
WHERE category IN ('Restaurants', 'Markets', 'Clothing And Shoes', 'Transportation', 'Sports And Leisure',
                   'Utilities (Monthly)', 'Childcare', 'Rent Per Month')
"""

_MATCHED_ITEMS = f"""
WITH prices AS MATERIALIZED ({CITY_PRICES})
SELECT a.city AS city_1, b.city AS city_2, basket, category, item_type, a.cost AS cost_1, b.cost AS cost_2,
       a.cost / nullif(b.cost, 0) * 100 - 100 AS pct_diff
FROM prices a JOIN prices b USING (basket, category, item_type)
"""

CITY_PAIR_DIFFERENCES = f"""
SELECT city_1, city_2, coalesce(basket, 'combined') AS basket, matches, pct_diff
FROM (
    SELECT city_1, city_2, basket, count(*) AS matches, avg(pct_diff) AS pct_diff
    FROM ({_MATCHED_ITEMS}) WHERE pct_diff IS NOT NULL GROUP BY city_1, city_2, ROLLUP (basket)
)
"""

ITEM_DIFFERENCES = f"""
SELECT city_2 AS city, category, item_type, cost_1 AS reference_cost, cost_2 AS city_cost, pct_diff
FROM ({_MATCHED_ITEMS}) WHERE city_1 = 'london' AND city_2 <> 'london'
"""

_DIFFERENCES = f"""
SELECT city_2 AS city_key, avg(pct_diff) FILTER (basket = 'consumer') AS consumer_diff,
       avg(pct_diff) FILTER (basket = 'rent') AS rent_diff
FROM ({_MATCHED_ITEMS}) WHERE city_1 = 'london' GROUP BY city_2
"""


def with_adjusted_salaries(table: str) -> str:
    """Build a query that adds consumer- and rent-adjusted monthly salaries to a table of client a's employees."""
    return f"""
    SELECT *, salary * (1 + coalesce(consumer_diff, 0) / 100) AS consumer_salary,
           salary * (1 + coalesce(rent_diff, 0) / 100) AS rent_salary
    FROM (SELECT *, salary_per_month_35ft AS salary, lower(string_split(location, ' ')[1]) AS city_key FROM {table})
    LEFT JOIN ({_DIFFERENCES}) USING (city_key)
    """


ADJUSTED_SALARIES = f"""
SELECT employee, city_key, salary, consumer_diff, rent_diff, consumer_salary, rent_salary
FROM ({with_adjusted_salaries("staff_a")})
"""
