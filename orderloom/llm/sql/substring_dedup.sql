with texts as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
),
words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place, len(words) as n
    from texts
),
windows as (
    select doc_id, place, n,
        string_agg(word, ' ') over (
            partition by doc_id order by place rows between current row and 12 following
        ) as spelled
    from words
),
repeated as (
    select doc_id, place, min(doc_id) over (partition by spelled) as first_doc_id
    from windows
    where place + 12 <= n
    qualify first_doc_id < doc_id
),
judged as (
    select doc_id, place, word,
        count(first_doc_id) over (in_text rows 12 preceding) > 0 as removed,
        first_doc_id is not null
            and first_doc_id is distinct from lag(first_doc_id) over in_text as opens_repeat
    from words left join repeated using (doc_id, place)
    window in_text as (partition by doc_id order by place)
)
select doc_id,
    count(word) as n_words,
    count(*) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256,
    (count(*) filter (opens_repeat))::int as n_repeats
from documents left join judged using (doc_id)
group by doc_id
