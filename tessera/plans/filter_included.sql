-- Sheet rows whose include is true, repeats kept.
SELECT filename, path, include, rename FROM manifest_sheet WHERE include
