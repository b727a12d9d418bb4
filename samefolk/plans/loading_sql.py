"""DuckDB SQL equivalents of the jobs in ``samefolk.plans.loading``."""

from string import ascii_lowercase, ascii_uppercase

from samefolk.plans.shared_sql import CONTACT_FIELDS, RECORDS, tiered_matches_sql

COMBINED_RECORDS = f"""
WITH {RECORDS}
SELECT unique_id, source_platform, source_customer_id, name, email, phone, address, zipcode, true_customer_id
FROM records"""

# Matches one CSV field, including its trailing comma.
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|),'


def _field_value_sql(column: str) -> str:
    return f"nullif(fields[list_position(header, '{column}')], '')"


def _typed(column: str, pattern: str, sql_type: str) -> str:
    return f"if(regexp_full_match({_field_value_sql(column)}, '{pattern}'), try_cast({_field_value_sql(column)} AS {sql_type}), NULL)"


_LOADED = f"""
split AS (
    SELECT *, regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})*') AS well_quoted,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}')] AS fields
    FROM export_lines
),
headers AS (
    SELECT file_name, fields AS header FROM split
    WHERE line_no = 0 AND well_quoted
      AND list_has_all(fields, ['name', 'email', 'phone', 'address', 'zipcode', 'true_customer_id'])
),
data_lines AS (
    SELECT *, well_quoted AND len(fields) = len(header) AS good
    FROM split JOIN headers USING (file_name) WHERE line_no <> 0 AND line_text <> ''
),
loaded AS (
    SELECT file_name, line_no,
           if(file_name LIKE 'shop%', 'SHOP_', 'BILL_')
               || (row_number() OVER (PARTITION BY file_name LIKE 'shop%' ORDER BY file_name, line_no) - 1)
               AS unique_id,
           if(file_name LIKE 'shop%', 'shop', 'billing') AS source_platform,
           {", ".join(f"{_field_value_sql(c)} AS {c}" for c in ("source_customer_id", "true_customer_id", *CONTACT_FIELDS))},
           {_typed("order_count", "[0-9]+", "INT")} AS order_count,
           {_typed("total_spent", "-?[0-9]+([.][0-9][0-9]?)?", "DECIMAL(18,2)")} AS total_spent,
           {_typed("subscription_active", "True|False", "BOOLEAN")} AS subscription_active,
           {_typed("lifetime_value", "-?[0-9]+([.][0-9][0-9]?)?", "DECIMAL(18,2)")} AS lifetime_value
    FROM data_lines WHERE good
)"""

INGEST_CUSTOMER_EXPORTS = f"""
WITH {_LOADED}
SELECT * REPLACE (total_spent::DOUBLE AS total_spent, lifetime_value::DOUBLE AS lifetime_value) FROM loaded"""

EXPORTS_TO_KPIS = f"""
WITH {_LOADED},
shop AS (FROM loaded WHERE source_platform = 'shop'),
billing AS (FROM loaded WHERE source_platform = 'billing'),
linked AS (
    SELECT tier, coalesce(shop.total_spent, 0) AS spent, coalesce(billing.lifetime_value, 0) AS billed
    FROM ({tiered_matches_sql("shop", "billing", "loaded")})
    JOIN shop ON shop.unique_id = unique_id_l JOIN billing ON billing.unique_id = unique_id_r
)
SELECT (SELECT count(*) FROM loaded) AS total_records,
       (SELECT count(*) FROM data_lines WHERE NOT good) AS quarantined_lines,
       count(*) FILTER (tier = 'auto_merge') AS duplicates_found,
       count(*) FILTER (tier = 'needs_review') AS review_pairs,
       (SELECT count(*) FROM loaded) - duplicates_found AS unique_customers,
       coalesce(sum(spent + billed) FILTER (tier = 'auto_merge' AND (spent > 0 OR billed > 0)), 0)::DOUBLE
           AS hidden_value
FROM linked"""


def _lowercase_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _strip_accents_sql(expr: str) -> str:
    chars = f"[if(unicode(c) BETWEEN 192 AND 383, strip_accents(c), c) FOR c IN string_split({expr}, '')]"
    return rf"regexp_replace(array_to_string({chars}, ''), '[\x{{300}}-\x{{36F}}]', '', 'g')"


def _words(expr: str) -> str:
    return rf"""regexp_extract_all({_lowercase_sql(expr)}, '[^\s\v.,"]+')"""


STANDARDIZE_CUSTOMERS = rf"""
WITH {RECORDS},
parts AS (
    SELECT unique_id, trim(zipcode, ' ') AS zipcode, {_words(_strip_accents_sql("address"))} AS address_words,
           {_words(rf"regexp_replace({_strip_accents_sql('name')}, '([a-z])([A-Z])', '\1 \2', 'g')")} AS name_words,
           string_split(regexp_replace({_lowercase_sql("email")}, '[\s\v]', '', 'g'), '@') AS email_parts,
           regexp_replace(regexp_replace(phone, '(?s)[xX].*', ''), '[^0-9]', '', 'g') AS digits,
           MAP {{'apartment': 'apt', 'avenue': 'ave', 'boulevard': 'blvd', 'court': 'ct', 'drive': 'dr', 'lane': 'ln',
                'road': 'rd', 'street': 'st', 'suite': 'ste'}} AS short
    FROM records
),
standard AS (
    SELECT unique_id, array_to_string(list_sort(name_words), ' ') AS name,
           array_to_string(
               [replace(string_split(part, '+')[1], '.', '') FOR part IN email_parts[:-2]] || email_parts[-1:], '@'
           ) AS email,
           right(digits, 10) AS phone,
           array_to_string([coalesce(short[word], word) FOR word IN address_words], ' ') AS address,
           CASE WHEN regexp_full_match(zipcode, '[0-9]{{1,5}}') THEN right('0000' || zipcode, 5)
                WHEN regexp_full_match(zipcode, '[0-9]{{1,5}}[- ]?[0-9]{{4}}')
                THEN right('0000' || rtrim(zipcode[:-5], '- '), 5) || '-' || zipcode[-4:]
                ELSE zipcode END AS zipcode
    FROM parts
)
SELECT unique_id, nullif(name, '') AS name, nullif(nullif(email, ''), 'walkin@till.example') AS email,
       nullif(nullif(phone, ''), '0000000000') AS phone, nullif(address, '') AS address,
       nullif(nullif(zipcode, ''), '00417') AS zipcode
FROM standard"""
