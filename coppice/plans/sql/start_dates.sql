-- Every start date of a plot in the new wave, null where it cannot be read.
-- uses: survey_dates_parsed
SELECT site_no, plot_no, parsed_date
FROM descriptors_new
LEFT JOIN survey_dates_parsed ON source = 'start' AND raw_text = description
WHERE code_group_description = 'Survey start date' AND site_no IS NOT NULL AND plot_no IS NOT NULL
