-- Included, excluded (false or null) and total rows of the slide sheet.
SELECT count(*) FILTER (WHERE include) AS included,
       count(*) FILTER (WHERE include IS NOT TRUE) AS excluded,
       count(*) AS total
FROM manifest_sheet
