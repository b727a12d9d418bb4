"""DuckDB SQL reference queries for the field variant jobs in ``samefolk.plans.synthetic``."""


def _variants_sql(
    field: str, helper_columns: str, where: str, **variant_exprs: str
) -> str:
    return f"""
    SELECT true_customer_id, original AS canonical_{field}, unnest({list(variant_exprs)}) AS variant,
           unnest([{", ".join(variant_exprs.values())}]) AS variant_text
    FROM (SELECT *, {helper_columns} FROM (SELECT DISTINCT true_customer_id, canonical_{field} AS original FROM ground_truth))
    WHERE {where}"""


NAME_VARIANTS = _variants_sql(
    "name",
    r"regexp_extract_all(original, '[^ \t\n\v\f\r]+') AS tokens",
    "len(tokens) > 0",
    same="original",
    initial_dot="array_to_string([left(tokens[1], 1) || '.'] || tokens[2:], ' ')",
    joined="array_to_string(tokens, '')",
    initials="array_to_string([left(token, 1) FOR token IN tokens[:-2]] || [tokens[-1]], ' ')",
    initial_last="if(len(tokens) = 1, original, left(tokens[1], 1) || ' ' || tokens[-1])",
    reversed="if(len(tokens) = 1, original, tokens[-1] || ' ' || tokens[1])",
    last_initial="if(len(tokens) = 1, original, array_to_string(tokens[:-2] || [left(tokens[-1], 1)], ' '))",
)

EMAIL_VARIANTS = _variants_sql(
    "email",
    "string_split(original, '@') AS parts",
    "len(parts) = 2",
    same="original",
    no_dots="replace(parts[1], '.', '') || '@' || parts[2]",
    first_segment="string_split(parts[1], '.')[1] || '@' || parts[2]",
    alias="parts[1] || '+shop@' || parts[2]",
    other_domain="parts[1] || '@othermail.test'",
)

PHONE_VARIANTS = _variants_sql(
    "phone",
    """regexp_replace(original, '[^0-9]', '', 'g') AS typed,
       if(length(typed) < 10, '555' || right(typed, 7), typed) AS d""",
    "original IS NOT NULL",
    same="original",
    digits="d",
    dashed="d[1:3] || '-' || d[4:6] || '-' || d[7:10]",
    parens="'(' || d[1:3] || ') ' || d[4:6] || '-' || d[7:10]",
    typo="d[:-2] || (right(d, 1)::INT + 1) % 10",
    country="'+1-' || d[1:3] || '-' || d[4:6] || '-' || d[7:10]",
)

ADDRESS_VARIANTS = _variants_sql(
    "address",
    "regexp_extract_all(original, '[A-Za-z0-9]+|[^A-Za-z0-9]+') AS runs, right(original, 1) AS ending",
    "original IS NOT NULL",
    same="original",
    abbreviated="replace(replace(replace(original, 'Street', 'St'), 'Avenue', 'Ave'), 'Road', 'Rd')",
    expanded="""coalesce(array_to_string(
        [CASE run WHEN 'St' THEN 'Street' WHEN 'Ave' THEN 'Avenue' ELSE run END FOR run IN runs], ''), '')""",
    short_unit="replace(replace(original, 'Apartment', 'Apt'), 'Suite', 'Ste')",
    added_unit="original || if(contains(original, 'Apt'), '', ', Apt 3')",
    typo="if(regexp_matches(ending, '[A-Za-z]'), left(original, -1) || chr(ascii(ending) + 1), original)",
)
