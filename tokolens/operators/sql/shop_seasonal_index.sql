-- Shop-month revenue over the shop's mean over observed months.
SELECT shop_id, yearmonth, sum_omset_monthly, sum_sum_omset_monthly, average_in_aYear, c_yearmonth,
       sum_omset_monthly / NULLIF(average_in_aYear, 0) AS seasonal_index
FROM (
  SELECT *, sum_sum_omset_monthly / NULLIF(c_yearmonth, 0) AS average_in_aYear
  FROM (
    SELECT shop_id, yearmonth, sum_omset_monthly,
           sum(sum_omset_monthly) OVER (PARTITION BY shop_id) AS sum_sum_omset_monthly,
           count(yearmonth) OVER (PARTITION BY shop_id) AS c_yearmonth
    FROM shop_monthly_revenue
  )
)
