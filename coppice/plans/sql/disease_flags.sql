SELECT site_no, plot_no, if(bool_or(description LIKE '%Chala%'), 'Present', 'Not present') AS dieback
FROM descriptors_new
WHERE site_no IS NOT NULL AND plot_no IS NOT NULL
GROUP BY ALL
