"""DuckDB SQL equivalents of the image jobs that need no interpolation, over views named after the tables."""

_VALID_IMAGES_SQL = """
SELECT * FROM grey_images
WHERE height > 0 AND width > 0 AND len(pixels) = height::BIGINT * width
    AND len([p FOR p IN pixels IF p BETWEEN 0 AND 255]) = len(pixels)
"""

TRANSLATE_SQL = f"""
WITH dots AS (
    SELECT image_id, height, width, place // width AS y, place % width AS x, pixel
    FROM (SELECT *, unnest(range(len(pixels))) AS place, unnest(pixels) AS pixel FROM ({_VALID_IMAGES_SQL}))
)
SELECT moved.image_id, moved.height, moved.width,
    list(coalesce(origin.pixel / 255, 0) ORDER BY moved.y, moved.x) AS intensities
FROM dots AS moved LEFT JOIN dots AS origin
    ON origin.image_id = moved.image_id AND origin.y = moved.y + 10 AND origin.x = moved.x + 5
GROUP BY ALL
"""

INTENSITY_TRANSFORMS_SQL = f"""
SELECT image_id, variant, height, width, list_min(intensities) AS min_intensity,
    list_max(intensities) AS max_intensity, intensities
FROM (
    SELECT image_id, height, width, unnest(['original', 'gamma_2', 'gamma_half', 'log']) AS variant,
        unnest([
            [p / 255 FOR p IN pixels], [pow(p / 255, 2) FOR p IN pixels],
            [sqrt(p / 255) FOR p IN pixels], [log2(1 + p / 255) FOR p IN pixels]
        ]) AS intensities
    FROM ({_VALID_IMAGES_SQL})
)
"""

HISTOGRAMS_SQL = f"""
WITH ranges AS MATERIALIZED (
    SELECT image_id, variant, intensities, if(min_intensity = max_intensity, 0.5, 0) AS margin,
        min_intensity - margin AS lo, max_intensity + margin AS hi
    FROM ({INTENSITY_TRANSFORMS_SQL})
), counts AS (
    SELECT image_id, variant, least(49, floor(50 * (u - lo) / (hi - lo) + 1e-9))::INTEGER AS bin_no, count(*) AS n
    FROM (SELECT image_id, variant, lo, hi, unnest(intensities) AS u FROM ranges)
    GROUP BY ALL
)
SELECT image_id, variant, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start, coalesce(n, 0) AS n_pixels
FROM (SELECT image_id, variant, lo, hi, unnest(range(50))::INTEGER AS bin_no FROM ranges)
LEFT JOIN counts USING (image_id, variant, bin_no)
"""
