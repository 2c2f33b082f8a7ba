SELECT stories_id AS id, array_to_string(list_transform(string_split(trim(regexp_replace(CASE WHEN string_split(url, '/')[-1] = '' THEN COALESCE(string_split(url, '/')[-2], '') ELSE string_split(url, '/')[-1] END, '[-_\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), ' '), lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') AS headline,
       model_score, url, source, CASE WHEN published_date IS NULL THEN NULL WHEN microsecond(published_date) % 1000000 <> 0 THEN strftime(published_date, '%Y-%m-%d %H:%M:%S.%f') ELSE strftime(published_date, '%Y-%m-%d %H:%M:%S') END AS published_date
FROM (SELECT DISTINCT stories_id, model_score, url, source, published_date FROM stories) s
