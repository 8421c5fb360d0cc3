WITH coded AS (
    SELECT *, try_cast(date_id[3:] AS INT) AS code,
           CASE WHEN sale_year BETWEEN 1900 AND 2100
                THEN code - (try(make_date(sale_year, sale_month, sale_day)) - DATE '1970-01-01')
           END AS lead
    FROM car_sales
    WHERE regexp_full_match(date_id, 'DT[0-9]{1,9}')
),
first_lead AS (
    SELECT (SELECT lead FROM coded WHERE batch_no <= 1 AND lead IS NOT NULL
            GROUP BY lead ORDER BY count(*) DESC, lead LIMIT 1) AS usual
),
first_mark AS (
    SELECT coalesce(max(code), -1) AS mark FROM coded, first_lead
    WHERE batch_no <= 1 AND (usual IS NULL OR lead <= usual + 3)
),
fresh AS (
    SELECT coded.* FROM coded, first_mark WHERE code > mark
),
second_lead AS (
    SELECT coalesce(usual, (SELECT lead FROM fresh WHERE lead IS NOT NULL
                            GROUP BY lead ORDER BY count(*) DESC, lead LIMIT 1)) AS usual
    FROM first_lead
),
loaded AS (
    SELECT 1 AS run, coded.* FROM coded, first_mark WHERE batch_no <= 1 AND code <= mark
    UNION ALL
    SELECT 2, * FROM fresh
    WHERE code <= (SELECT max(code) FROM fresh, second_lead
                   WHERE usual IS NULL OR lead <= usual + 3)
),
dim_branch AS (
    SELECT branch_id, row_number() OVER (ORDER BY min(run), branch_id) AS dim_branch_key,
           first(branch_name ORDER BY run DESC, sale_year DESC, sale_month DESC, sale_day DESC,
                 branch_name DESC) AS latest_branch_name
    FROM loaded WHERE branch_id IS NOT NULL GROUP BY branch_id
),
dim_dealer AS (
    SELECT dealer_id, row_number() OVER (ORDER BY min(run), dealer_id) AS dim_dealer_key,
           first(dealer_name ORDER BY run DESC, sale_year DESC, sale_month DESC, sale_day DESC,
                 dealer_name DESC) AS latest_dealer_name
    FROM loaded WHERE dealer_id IS NOT NULL GROUP BY dealer_id
),
dim_model AS (
    SELECT model_id, row_number() OVER (ORDER BY min(run), model_id) AS dim_model_key
    FROM loaded WHERE model_id IS NOT NULL GROUP BY model_id
),
dim_date AS (
    SELECT date_id, row_number() OVER (ORDER BY min(run), date_id) AS dim_date_key
    FROM loaded GROUP BY date_id
)
SELECT branch_id, dealer_id, model_id, date_id,
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
       latest_branch_name AS branch_name, latest_dealer_name AS dealer_name,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM loaded
LEFT JOIN dim_branch USING (branch_id)
LEFT JOIN dim_dealer USING (dealer_id)
LEFT JOIN dim_model USING (model_id)
LEFT JOIN dim_date USING (date_id)
GROUP BY ALL
