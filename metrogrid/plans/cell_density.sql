-- Hourly in-grid ping counts per day and cell, with the cell centre.
WITH lines AS (
  SELECT string_split(replace(line, '"', ''), ',') AS f,
         contains(replace(line, '"', ''), 'IMEI,00:00-01:00') AS hdr
  FROM track_lines
), kept AS (
  SELECT f, CAST(try_strptime(f[1], '%Y%m%d') AS DATE) AS day, f[2] AS device_id
  FROM lines
  WHERE NOT hdr AND len(f) >= 2 AND regexp_full_match(f[1], '[0-9]{8}')
    AND try_strptime(f[1], '%Y%m%d') IS NOT NULL AND f[2] <> ''
), slots AS (
  SELECT day, device_id, CAST(h AS INTEGER) AS hour,
         f[3 + 2 * h] AS lon_s, f[4 + 2 * h] AS lat_s
  FROM kept, range(0, 24) AS t(h)
), pings AS (
  SELECT day, device_id, hour, CAST(lon_s AS DOUBLE) AS lon, CAST(lat_s AS DOUBLE) AS lat
  FROM slots
  WHERE regexp_full_match(lon_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
    AND regexp_full_match(lat_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
), grid AS (
  SELECT 121.002652e0 AS w, 121.978284e0 AS e, 30.764571e0 AS s, 31.459585e0 AS n,
         (121.978284e0 - 121.002652e0) / 25 AS dx, (31.459585e0 - 30.764571e0) / 20 AS dy
), raw AS (
  SELECT p.*, g.*, floor((lon - w) / dx) AS k0, floor((n - lat) / dy) AS r0
  FROM pings p, grid g
  WHERE lon > w AND lon < e AND lat > s AND lat < n
), cr AS (
  SELECT day, hour, w, n, dx, dy,
         CASE WHEN lon < w + k0 * dx THEN k0 - 1
              WHEN lon >= w + (k0 + 1) * dx THEN k0 + 1 ELSE k0 END AS k,
         CASE WHEN lat > n - r0 * dy THEN r0 - 1
              WHEN lat <= n - (r0 + 1) * dy THEN r0 + 1 ELSE r0 END AS r
  FROM raw
)
SELECT day, hour, CAST(r * 24 + k + 1 AS INTEGER) AS cell,
       w + k * dx + dx / 2 AS center_lon, n - r * dy - dy / 2 AS center_lat,
       count(*) AS pings
FROM cr
WHERE k >= 0 AND k <= 23 AND r >= 0 AND r <= 18
GROUP BY ALL
