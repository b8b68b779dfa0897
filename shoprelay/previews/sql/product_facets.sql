SELECT id, category, day_of_week, trimester, year
FROM catalogue_posts LEFT JOIN facets_by_site ON object_id = id AND site = 'production'
