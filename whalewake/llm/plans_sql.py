"""Brute-force DuckDB SQL reference implementations of two of the plans."""

WITHOUT_BOILERPLATE = """
with lines as (
    select doc_id, source, place, line, nullif(trim(line, ' ' || chr(9) || chr(13)), '') as trimmed
    from (
        select doc_id, source, unnest(parts) as line, generate_subscripts(parts, 1) as place
        from (select *, string_split(coalesce(text, ''), chr(10)) as parts from documents)
    )
),
pages as (
    select distinct source, list(trimmed order by place) filter (trimmed is not null) as content
    from lines
    group by doc_id, source
),
boilerplate as (
    select source, trimmed
    from (
        select source, total, unnest(list_distinct(content)) as trimmed
        from (select *, count(*) over (partition by source) as total from pages)
    )
    group by source, total, trimmed
    having count(*) >= 3 and count(*) / total > 0.02
),
cleaned as (
    select
        doc_id,
        coalesce(string_agg(line, chr(10) order by place) filter (b.trimmed is null), '') as kept,
        count(b.trimmed)::int as n_dropped_lines
    from lines l
    left join boilerplate b on l.source is not distinct from b.source and l.trimmed = b.trimmed
    group by doc_id
)
select
    doc_id,
    if(text is null, null, kept) as text,
    lang,
    source,
    if(text is null, null, length(kept)) as n_chars,
    n_dropped_lines
from documents join cleaned using (doc_id)
"""

EXACT_NEIGHBOURS = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as whole
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
select
    query_id,
    (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
    vec_id,
    score
from (
    select q.vec_id as query_id, v.vec_id, list_inner_product(q.whole, v.whole)::bigint as score
    from vectors q join vectors v on len(q.whole) = len(v.whole) and q.vec_id != v.vec_id
    where q.vec_id % 50 = 0
)
qualify rank <= 5
"""
