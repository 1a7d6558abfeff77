-- Whether each request is valid, and the query a valid request runs.
WITH q AS (SELECT request_id, option, value, string_split(value, ',') AS items FROM report_requests),
     c AS (SELECT request_id, option,
                  coalesce(CASE
                    WHEN option IN ('-search-user-id', '-find-favourite-genre')
                      THEN list_bool_and(list_transform(items, lambda x: regexp_full_match(x, ' *[+-]?[0-9]+ *')))
                    WHEN option = '-compare-movie-tastes'
                      THEN len(items) = 2
                           AND list_bool_and(list_transform(items, lambda x: regexp_full_match(x, ' *[+-]?[0-9]+ *')))
                    WHEN option = '-search-movie-id' THEN regexp_full_match(value, ' *[+-]?[0-9]+ *')
                    WHEN option IN ('-list-rating', '-list-watches')
                      THEN regexp_full_match(value, ' *[+-]?[0-9]+ *')
                           AND (NOT starts_with(trim(value, ' '), '-') OR regexp_full_match(trim(value, ' '), '-0+'))
                    WHEN option = '-search-year' THEN regexp_full_match(value, '[0-9]{4}')
                    WHEN option IN ('-search-movie-title', '-search-genre') THEN value IS NOT NULL
                    ELSE false END, false) AS valid
           FROM q)
SELECT request_id, valid,
       CASE WHEN valid THEN CASE option
         WHEN '-search-user-id' THEN 'user_activity'
         WHEN '-find-favourite-genre' THEN 'favourite_genres'
         WHEN '-compare-movie-tastes' THEN 'compare_tastes'
         WHEN '-search-movie-id' THEN 'movie_stats_by_id'
         WHEN '-list-rating' THEN 'top_by_rating_sum'
         WHEN '-list-watches' THEN 'top_by_watches'
         WHEN '-search-year' THEN 'movies_by_year'
         WHEN '-search-movie-title' THEN 'movie_stats_by_title'
         WHEN '-search-genre' THEN 'movies_by_genre' END END AS query
FROM c
