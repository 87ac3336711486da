SELECT golden_id, full_name, count(DISTINCT o_custkey) AS account_count, count(*) AS order_count,
       sum(o_totalprice) AS total_price, max(o_orderdate) AS last_order_ts
FROM orders
LEFT JOIN $assigned_nodes ON node = printf('ERP:%010d', o_custkey)
LEFT JOIN $master_customers USING (golden_id)
GROUP BY ALL
