WITH classes AS (
    SELECT split, class_key, count(*) AS size
    FROM images
    WHERE split IN ('train', 'test') AND class_key IS NOT NULL
    GROUP BY split, class_key
)
SELECT own.split,
       sum(own.size)::BIGINT AS n_images,
       count(*) AS n_classes,
       count(*) FILTER (own.size > 1) AS pairable_classes,
       max(own.size) AS largest_class,
       count(other.size) AS shared_classes,
       n_classes * (n_classes - 1) // 2 AS class_pairs,
       sum(own.size * (own.size - 1) // 2)::BIGINT AS same_class_pairs,
       least(if(own.split = 'train', 500, 149), n_classes) * pairable_classes / n_classes
           AS expected_positives
FROM classes own
LEFT JOIN classes other ON other.class_key = own.class_key AND other.split != own.split
GROUP BY own.split
