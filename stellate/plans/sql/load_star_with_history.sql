-- Staged sales with the highest version of each master that was valid at their date, or version 1.
WITH {staging_ctes}, customer_version AS (
    SELECT *, row_number() OVER (PARTITION BY nk_number ORDER BY seq) AS version
    FROM (SELECT *, lag(struct_pack(a := first_name, b := last_name)) OVER (PARTITION BY nk_number ORDER BY seq) AS before FROM customer_ordered)
    WHERE before IS DISTINCT FROM struct_pack(a := first_name, b := last_name)
), article_version AS (
    SELECT *, row_number() OVER (PARTITION BY nk_number ORDER BY seq) AS version
    FROM (SELECT *, lag(struct_pack(a := name, b := description)) OVER (PARTITION BY nk_number ORDER BY seq) AS before FROM article_ordered)
    WHERE before IS DISTINCT FROM struct_pack(a := name, b := description)
), store_version AS (
    SELECT *, row_number() OVER (PARTITION BY nk_number ORDER BY seq) AS version
    FROM (SELECT *, lag(name) OVER (PARTITION BY nk_number ORDER BY seq) AS before FROM store_ordered)
    WHERE before IS DISTINCT FROM name
), chosen AS (
    SELECT s.nk, s.customer_number, s.article_number, s.store_number,
           (SELECT coalesce(max(version), 1) FROM customer_version v WHERE v.nk_number = s.customer_number AND v.extracted_at <= s.sale_date) AS customer_version,
           (SELECT coalesce(max(version), 1) FROM article_version v WHERE v.nk_number = s.article_number AND v.extracted_at <= s.sale_date) AS article_version,
           (SELECT coalesce(max(version), 1) FROM store_version v WHERE v.nk_number = s.store_number AND v.extracted_at <= s.sale_date) AS store_version
    FROM stage_sale s WHERE s.sale_date IS NOT NULL
)
SELECT x.nk, x.customer_version, c.first_name, c.last_name, x.article_version, a.name, a.description, x.store_version, t.name
FROM chosen x
JOIN customer_version c ON c.nk_number = x.customer_number AND c.version = x.customer_version
JOIN article_version a ON a.nk_number = x.article_number AND a.version = x.article_version
JOIN store_version t ON t.nk_number = x.store_number AND t.version = x.store_version
