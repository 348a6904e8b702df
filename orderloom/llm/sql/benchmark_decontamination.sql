with texts as (
    select is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from (
        select false as is_item, doc_id as id, text from documents
        union all
        select true, item_id, text from benchmark
    )
),
words as (
    select is_item, id, unnest(words) as word, generate_subscripts(words, 1) as place,
        len(words) as n
    from texts
),
stretches as (
    select is_item, id, place, n,
        list(word) over (
            partition by is_item, id order by place rows between current row and 9 following
        ) as ahead
    from words
),
item_windows as (
    select id::varchar as item_id, len(ahead) as length, array_to_string(ahead, ' ') as spelled
    from stretches
    where is_item and len(ahead) = least(n, 10)
),
document_windows as (
    select doc_id, place, array_to_string(ahead[1:length], ' ') as spelled
    from (
        select id as doc_id, place, ahead, generate_subscripts(ahead, 1) as length
        from stretches
        where not is_item
    )
    where length in (select length from item_windows)
),
hits as (
    select doc_id, item_id, unnest(range(place, place + length)) as place
    from document_windows join item_windows using (spelled)
),
found as (
    select doc_id, count(distinct place) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id, ',' order by item_id) as items
    from hits
    group by doc_id
)
select id as doc_id,
    len(words) as n_words,
    coalesce(n_hit, 0) as n_hit,
    coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256,
    n_hit is not null as contaminated
from texts left join found on id = doc_id
where not is_item
