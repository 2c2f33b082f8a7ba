SELECT id, title, array_to_string(list_transform(string_split(trim(regexp_replace(title, '[-_\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), ' '), lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') AS clean_title
FROM (SELECT DISTINCT id, title FROM articles) a
