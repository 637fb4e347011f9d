SELECT code, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok AND soft) AS warned,
    count(*) FILTER (NOT ok AND NOT soft) AS failed, count(*) AS total
FROM sync_checks GROUP BY code
