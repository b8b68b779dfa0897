SELECT site, object_id,
    arg_max(label, code) FILTER (facet = 'category') AS category,
    arg_max(label, code) FILTER (facet = 'day_of_week') AS day_of_week,
    arg_max(label, code) FILTER (facet = 'trimester') AS trimester,
    arg_max(label, code) FILTER (facet = 'year') AS year
FROM term_relationships JOIN facet_labels ON code = term_taxonomy_id
GROUP BY ALL
