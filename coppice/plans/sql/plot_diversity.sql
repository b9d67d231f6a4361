-- uses: ground_flora_entries
WITH shares AS (
    SELECT *, cover / sum(cover) OVER (PARTITION BY site_no, plot_no, wave) AS share,
           bool_and(cover IS NOT NULL) OVER (PARTITION BY site_no, plot_no, wave, growth_form) AS known
    FROM ground_flora_entries
)
SELECT site_no, plot_no, wave,
       count(DISTINCT amalgam_code) AS species_rich,
       CASE WHEN bool_and(known) THEN 0 - sum(share * ln(share)) END AS species_shannon,
       coalesce(sum(cover) FILTER (known AND growth_form = 'f'), 0) AS forb_cover,
       coalesce(sum(cover) FILTER (known AND growth_form = 'fe'), 0) AS fern_cover,
       coalesce(sum(cover) FILTER (known AND growth_form = 'g'), 0) AS grass_cover,
       coalesce(sum(cover) FILTER (known AND growth_form = 'w'), 0) AS wood_cover
FROM shares
GROUP BY ALL
