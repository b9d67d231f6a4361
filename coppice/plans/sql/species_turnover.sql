-- uses: flora_harmonised
WITH covers AS (
    SELECT * REPLACE (CASE WHEN cover < 5 THEN 1 ELSE cover END AS cover) FROM flora_harmonised
), shares AS (
    SELECT *, CASE WHEN bool_and(cover IS NOT NULL) OVER visit THEN cover / sum(cover) OVER visit END AS share
    FROM covers
    WINDOW visit AS (PARTITION BY site_no, plot_no, wave)
), earlier AS (
    SELECT *, wave AS from_wave FROM shares s
    WHERE EXISTS (FROM covers c WHERE (c.site_no, c.plot_no, c.wave) = (s.site_no, s.plot_no, s.wave + 1))
), later AS (
    SELECT *, wave - 1 AS from_wave FROM shares s
    WHERE EXISTS (FROM covers c WHERE (c.site_no, c.plot_no, c.wave) = (s.site_no, s.plot_no, s.wave - 1))
)
SELECT coalesce(a.site_no, b.site_no) AS site_no, coalesce(a.plot_no, b.plot_no) AS plot_no,
       coalesce(a.from_wave, b.from_wave) AS from_wave,
       coalesce(a.amalgam_code, b.amalgam_code) AS amalgam_code,
       coalesce(a.amalgam_name, b.amalgam_name) AS amalgam_name,
       CASE WHEN b.wave IS NULL THEN 'lost' WHEN a.wave IS NULL THEN 'gained' ELSE 'kept' END AS status,
       CASE WHEN a.wave IS NULL THEN 0 ELSE a.cover END AS cover_before,
       CASE WHEN b.wave IS NULL THEN 0 ELSE b.cover END AS cover_after,
       CASE WHEN a.wave IS NULL THEN 0 ELSE a.share END AS share_before,
       CASE WHEN b.wave IS NULL THEN 0 ELSE b.share END AS share_after
FROM earlier a
FULL JOIN later b
    ON a.site_no = b.site_no AND a.plot_no = b.plot_no AND a.from_wave = b.from_wave
    AND a.amalgam_code IS NOT DISTINCT FROM b.amalgam_code AND a.amalgam_name IS NOT DISTINCT FROM b.amalgam_name
