-- Every response at every visit or site, with the first reason, if any, why no fit can use it.
-- uses: plot_summary, regeneration_flags, site_summary
WITH stacked AS (
    SELECT site_no, plot_no, wave, (day_of_year - 200) / 30 AS yday, awi_region, species_rich,
           unnest(['species_rich', 'stem_count', 'tree_richness', 'species_shannon', 'mean_basal_area', 'forb_cover',
                   'fern_cover', 'grass_cover', 'wood_cover', 'bramble', 'awi_share', 'regen', 'ash_regen']) AS response,
           unnest(['negbinomial', 'negbinomial', 'poisson', 'gaussian', 'gamma', 'hurdle_gamma', 'hurdle_gamma',
                   'hurdle_gamma', 'hurdle_gamma', 'hurdle_gamma', 'binomial', 'bernoulli', 'bernoulli']) AS family,
           unnest([species_rich, stem_count, tree_richness, species_shannon, mean_basal_area, forb_cover,
                   fern_cover, grass_cover, wood_cover, bramble, awi_rich, regen::INT, ash_regen::INT]) AS y
    FROM plot_summary
    JOIN regeneration_flags USING (site_no, plot_no, wave)
    UNION ALL
    SELECT site_no, NULL, wave, (day_of_year - 200) / 30, awi_region, species_rich,
           unnest(['site_richness', 'site_awi_share']), unnest(['negbinomial', 'binomial']),
           unnest([species_rich, awi_rich])
    FROM site_summary
)
SELECT response, site_no, plot_no, wave, family, y, CASE WHEN family = 'binomial' THEN species_rich END AS trials,
       yday, awi_region,
       CASE WHEN y IS NULL THEN 'no value'
            WHEN yday IS NULL AND family <> 'bernoulli' THEN 'no survey day'
            WHEN y < 0 AND family IN ('poisson', 'negbinomial', 'binomial') THEN 'negative count'
            WHEN y <= 0 AND family = 'gamma' THEN 'not positive'
            WHEN y > trials THEN 'more successes than trials'
            WHEN awi_region IS NULL AND family = 'binomial' THEN 'no indicator region' END AS reason
FROM stacked
