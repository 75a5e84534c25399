WITH RECURSIVE visits AS (
    SELECT DISTINCT instance, src_ip FROM slow_executions WHERE filled{src_ip} IS NOT NULL
), links AS (
    SELECT own.instance, other.instance AS neighbour, src_ip
    FROM visits AS own JOIN visits AS other USING (src_ip)
    WHERE own.instance <> other.instance
), reachable AS (
    SELECT DISTINCT instance, instance AS reached FROM slow_executions
    UNION
    SELECT reachable.instance, neighbour FROM reachable JOIN links ON links.instance = reached
)
SELECT instance, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(DISTINCT src_ip) FROM links WHERE links.instance = reachable.instance) AS shared_clients
FROM reachable
GROUP BY instance
