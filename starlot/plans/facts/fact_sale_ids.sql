SELECT row_number() OVER (
           ORDER BY dim_date_key NULLS FIRST, dim_branch_key NULLS FIRST,
                    dim_dealer_key NULLS FIRST, dim_model_key NULLS FIRST,
                    revenue NULLS FIRST, units_sold NULLS FIRST
       ) AS sale_id,
       *
FROM stored_fact
