WITH sites(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages),
unescaped AS (
    SELECT *, string_split(coalesce(array_to_string([
        if(regexp_full_match(part, '(?i)%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)'), url_decode(part), part)
        FOR part IN regexp_extract_all(host || path, '(?s)%[0-9A-Fa-f]{2}|.')], ''), ''), '/') AS parts
    FROM parsed),
canonical AS (
    SELECT *,
        translate(rtrim(regexp_replace(regexp_extract(parts[1], '[^@]*\z'), ':[0-9]*\z', ''), '.'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_host,
        list_reduce([''] || parts[2:], lambda so_far, part:
            CASE WHEN part = '..' THEN regexp_replace(so_far, '/[^/]*\z', '')
                 WHEN part IN ('', '.') THEN so_far ELSE so_far || '/' || part END)
            || if(len(parts) = 1 OR parts[-1] IN ('', '.', '..'), '/', '') AS plain_path
    FROM unescaped),
matched AS (
    SELECT *,
        (SELECT arg_max({'rule': s.host || s.path, 'verdict': s.verdict}, length(s.host || s.path)) FROM sites s
         WHERE ends_with('.' || p.host, '.' || s.host) AND starts_with(p.path, s.path)) AS site,
        (SELECT arg_max({'rule': s.host || s.path, 'verdict': s.verdict}, length(s.host || s.path)) FROM sites s
         WHERE ends_with('.' || plain_host, '.' || s.host) AND starts_with(plain_path, s.path)) AS plain_site,
        CASE WHEN regexp_matches(plain_path, '/(login|signup|cart)(/|\z)') THEN 'account page'
             WHEN regexp_matches(plain_path, '/(wp-admin|cgi-bin)/|^/(robots\.txt|sitemap[^/]*\.xml)\z')
                 THEN 'site tooling'
             WHEN regexp_matches(plain_path, '\.(css|js|gif|jpg|png|mp[^/]|zip|exe)\z') THEN 'not text' END AS kind
    FROM canonical p)
SELECT page_id, host, path, site.rule AS rule,
    coalesce(site.verdict, plain_site.verdict, if(kind IS NULL, 'allow', 'block')) AS verdict,
    if(site IS NULL, coalesce('respelled ' || plain_site.rule, kind), NULL) AS page_kind
FROM matched
