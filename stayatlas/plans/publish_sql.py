"""DuckDB SQL equivalents of the serving views in `stayatlas.plans.publish`."""

from stayatlas.functions.display import SHARE_LINK
from stayatlas.plans.terms_sql import NOT_PLACEHOLDER

RESULT_CARDS = f"""
SELECT doc_id, name, address, rate,
    len(list_filter([2, 4, 6, 8, 10], lambda step: step <= points))::INT AS stars_full,
    (points > 0 AND points % 2 = 1)::INT AS stars_half,
    len(list_filter([0, 2, 4, 6, 8], lambda step: step >= points))::INT AS stars_empty,
    price, pictures[1] AS cover, url, reviews_url, '{SHARE_LINK}' || url AS share_link
FROM (SELECT *, floor(if(isfinite(rate), rate::DOUBLE, -1) + 0.5e0) AS points FROM hotel_docs)
WHERE {NOT_PLACEHOLDER}"""

PICTURE_GALLERY = """
SELECT doc_id, slide::INT AS slide, href, slide || ' / ' || slides AS title
FROM (SELECT doc_id, len(pictures) AS slides, unnest(pictures) AS href,
        generate_subscripts(pictures, 1) AS slide FROM hotel_docs)
WHERE href NOT IN ('', '#')"""

FORMAT_DESCRIPTIONS = r"""
WITH trimmed AS (
    SELECT doc_id,
        regexp_replace(description, '^[\pZ\t-\r\x{FEFF}]+|[\pZ\t-\r\x{FEFF}]+$', '', 'g') AS text
    FROM hotel_docs),
marked_up AS (
    SELECT doc_id, text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
        .regexp_replace('\n+', '<br /><br />', 'g') AS html
    FROM trimmed)
SELECT doc_id, left(html, cut - 1) || substr(html, cut).replace('<br /><br />', '<br />')
    .regexp_replace('Hotel Chain<br />:<br />', 'Hotel Chain: ') AS description_html
FROM (SELECT *, greatest(instr(html, 'We speak your language!'), 1) AS cut FROM marked_up)"""
