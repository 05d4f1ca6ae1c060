SELECT o_orderkey, o_custkey, o_orderdate::DATE AS o_orderdate,
    struct_pack(o_orderstatus, o_orderpriority) AS handling, lines
FROM orders LEFT JOIN (
    SELECT l_orderkey, list(
        struct_pack(l_linenumber, l_partkey, l_suppkey, l_shipdate := epoch_ms(l_shipdate))
        ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST,
                 l_suppkey NULLS FIRST, l_shipdate NULLS FIRST) AS lines
    FROM lineitem
    GROUP BY l_orderkey
) ON l_orderkey = o_orderkey
