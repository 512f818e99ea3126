-- uses: panel_first_rows
WITH RECURSIVE seasons AS MATERIALIZED (
    SELECT county_id, year, [trend, jun_shortfall, temp_ja, prec_ja, prec_ja * prec_ja, yield_bu_acre] AS v
    FROM panel_first_rows
    WHERE year BETWEEN 1988 AND 2019 AND county_id IS NOT NULL
      AND yield_bu_acre + trend + jun_shortfall + temp_ja + prec_ja + prec_ja_sq + dummy_2003 IS NOT NULL
), sweeps AS (
    -- Gauss-Jordan elimination of the cross products, which start with the intercept (0) already swept out.
    SELECT 0 AS done, i, j,
           CASE WHEN i = 0 AND j = 0 THEN -1 / count(*) WHEN i = 0 OR j = 0 THEN avg(v[i + j])
                ELSE count(*) * covar_pop(v[i], v[j]) END AS c
    FROM seasons, range(7) down(i), range(7) across(j)
    GROUP BY i, j
    UNION ALL
    SELECT s.done + 1, s.i, s.j,
           CASE WHEN s.i = p.i AND s.j = p.i THEN -1 / p.c WHEN p.i IN (s.i, s.j) THEN s.c / p.c
                ELSE s.c - beside.c * above.c / p.c END
    FROM sweeps s
    JOIN sweeps p ON p.i = s.done + 1 AND p.j = p.i
    JOIN sweeps beside ON beside.i = s.i AND beside.j = p.i
    JOIN sweeps above ON above.i = p.i AND above.j = s.j
    WHERE s.done < 5 AND p.c > 1e-9
), terms AS MATERIALIZED (
    SELECT i, max(c) FILTER (j = 6) AS coefficient, list(-c ORDER BY j) FILTER (j < 6) AS bread
    FROM sweeps
    WHERE done = 5 AND i < 6 AND (SELECT c FROM sweeps WHERE done = 5 AND i = 6 AND j = 6) > 1e-9
    GROUP BY i
), clusters AS (
    SELECT i, grouping(county_id, year) AS kind, count(*) AS n, sum(
        list_dot_product(bread, [1] || v[1:5])
        * (v[6] - list_dot_product((SELECT list(coefficient ORDER BY i) FROM terms), [1] || v[1:5]))) AS influence
    FROM seasons, terms
    GROUP BY GROUPING SETS ((i, county_id), (i, year), (i, county_id, year))
), variances AS (
    SELECT i, kind, sum(n)::BIGINT AS n_obs, count(*) AS g,
           g / (g - 1) * (n_obs - 1) / (n_obs - 6) * sum(influence * influence) AS variance
    FROM clusters
    GROUP BY i, kind
    QUALIFY min(g) OVER () > 1
), tests AS (
    SELECT clustering, i, n_obs, coefficient, min(g) AS n_clusters,
           CASE WHEN sum(sign * variance) > 0 THEN sqrt(sum(sign * variance)) END AS std_error
    FROM variances JOIN terms USING (i)
    JOIN (VALUES ('county', 1, 1), ('year', 2, 1), ('two_way', 1, 1), ('two_way', 2, 1), ('two_way', 0, -1))
        parts(clustering, kind, sign) USING (kind)
    GROUP BY clustering, i, n_obs, coefficient
), angles AS (
    -- Student's t for whole degrees of freedom is a finite series in this angle (Abramowitz and Stegun, 26.7.3-4).
    SELECT *, n_clusters - 1 AS df, coefficient / std_error AS t_value, atan(abs(t_value) / sqrt(df)) AS angle
    FROM tests
)
SELECT clustering, ['intercept', 'trend', 'jun_shortfall', 'temp_ja', 'prec_ja', 'prec_ja_pow2'][i + 1] AS term,
       n_obs, n_clusters, coefficient, std_error, t_value,
       1 - df % 2 * 2 * angle / pi() - sin(angle) / sqrt(pi()) * coalesce(list_sum(list_transform(
           range(df % 2, df - 1, 2), lambda k: exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1)) * pow(cos(angle), k))), 0)
           AS p_value
FROM angles
