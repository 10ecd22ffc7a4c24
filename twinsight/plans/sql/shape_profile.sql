SELECT split, height, width, channels,
       count(*) AS n_images,
       count(*) FILTER (
           height >= 1 AND width >= 1 AND channels IN (1, 3, 4)
           AND octet_length(pixels) = height::HUGEINT * width * channels
       ) AS n_well_formed,
       coalesce(height = 32 AND width = 32 AND channels = 4, false) AS fits_model
FROM images
GROUP BY split, height, width, channels
