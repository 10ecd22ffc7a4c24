SELECT image_id, height, width, 4 AS channels,
       CASE images.channels
           WHEN 1 THEN unhex(regexp_replace(hex(pixels), '(..)', '\1\1\1FF', 'g'))
           WHEN 3 THEN unhex(regexp_replace(hex(pixels), '(......)', '\1FF', 'g'))
           ELSE pixels
       END AS pixels
FROM images
WHERE height >= 1 AND width >= 1 AND channels IN (1, 3, 4)
      AND octet_length(pixels) = height::HUGEINT * width * channels
