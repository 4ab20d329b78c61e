-- The commission on `sales` against `goal`: every rate whose tier is reached, on the sales above its threshold.
CAST(if(${tier_of_sales} >= 'Tier 2', 0.05, 0.00) * sales
   + if(${tier_of_sales} >= 'Tier 3', 0.06, 0.00) * (sales - goal)
   + if(${tier_of_sales} >= 'Tier 4', 0.07, 0.00) * (sales - goal * 1.25) AS DECIMAL(38, 17))
