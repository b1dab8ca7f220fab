-- Image rows without exact repeats.
SELECT DISTINCT * FROM digit_images
