"""DuckDB SQL equivalent of the bounding box decoding job."""

DECODE_CROP_BOXES = """
WITH boxes AS (
    SELECT DISTINCT image_id, y, x, score,
        trunc(4 * x + cos(angle::DOUBLE) * d1 + sin(angle::DOUBLE) * d2)::INT AS x1,
        trunc(4 * y - sin(angle::DOUBLE) * d1 + cos(angle::DOUBLE) * d2)::INT AS y1,
        trunc(x1 - (d1::DOUBLE + d3))::INT AS x0, trunc(y1 - (d0::DOUBLE + d2))::INT AS y0
    FROM detector_cells WHERE score >= 0.5
), scaled AS (
    SELECT *, trunc(x0 * (width / 320)) AS px0, trunc(x1 * (width / 320)) AS px1,
        trunc(y0 * (height / 320)) AS py0, trunc(y1 * (height / 320)) AS py1,
        trunc((px1 - px0) * 0.1::DOUBLE) AS dx, trunc((py1 - py0) * 0.1::DOUBLE) AS dy
    FROM boxes LEFT JOIN screenshots USING (image_id)
)
SELECT image_id, y, x, score, [x0, y0, x1, y1] AS box, CASE WHEN width IS NOT NULL THEN [
    greatest(0, px0 - dx), greatest(0, py0 - dy), least(width, px1 + 2 * dx), least(height, py1 + 2 * dy)
]::INT[] END AS crop
FROM scaled
"""
