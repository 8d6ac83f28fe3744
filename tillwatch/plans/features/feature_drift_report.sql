-- uses: scoring_values
WITH ranked AS (
    SELECT
        *,
        value::VARCHAR::DECIMAL(28, 6) AS rounded,
        row_number() OVER (PARTITION BY source, feature ORDER BY value) AS place,
        count(*) OVER (PARTITION BY source, feature) AS n
    FROM scoring_values
), cuts AS (
    SELECT feature, list(DISTINCT rounded) AS edges
    FROM ranked, range(1, 10) AS deciles(k)
    WHERE source = 'history' AND place = (k * n + 9) // 10
    GROUP BY feature
), counted AS (
    SELECT
        feature,
        bin,
        source,
        avg(value) AS mean,
        (count(*) FILTER (len(list_filter(edges, lambda edge: edge < rounded)) = bin) + 0.5)
            / (count(*) + 0.5 * (len(edges) + 1)) AS share
    FROM (SELECT *, unnest(range(len(edges) + 1)) AS bin FROM cuts) JOIN ranked USING (feature)
    GROUP BY feature, edges, bin, source
)
SELECT
    feature,
    count(*)::INT AS bins,
    min(t.mean) AS training_mean,
    min(l.mean) AS live_mean,
    sum((l.share - t.share) * ln(l.share / t.share)) AS stability_index
FROM counted t JOIN counted l USING (feature, bin)
WHERE t.source = 'history' AND l.source = 'live'
GROUP BY feature
