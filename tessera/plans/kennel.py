"""Kennel ledger clean-up: string repairs, flag recoding, breed resolution, date
parsing, client merging and keys, row checks and migration to the later schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.functions.dates import parse_date
from tessera.functions.strings import (blank_to_null, canonical_label, collapse_runs, digits_only,
                                       recode, trim_ws)
from tessera.operators import cleaning, integrity
from tessera.operators.graph import linked_rows
from tessera.operators.keys import assign_keys
from tessera.session import fresh_dir
from tessera.sources.sinks import append_rows, create_table, write_tables
from tessera.sources.tables import read_table

TEXT_COLUMNS = ["dog_name", "breed", "sex", "tattooed", "coat", "client_last", "client_first",
                "address", "phone", "email", "sold_on"]

# Spellings of the sex flag (compared trimmed, lower-cased, NFC).
SEX_FLAGS = {"male": True, "mâle": True, "m": True, "maal": True,
             "female": False, "femelle": False, "f": False}
# Spellings of the tattoo flag.
TATTOO_FLAGS = {"oui": True, "yes": True, "y": True, "1": True, "true": True,
                "non": False, "no": False, "n": False, "0": False, "false": False}
# Breed vocabulary and aliases for names too far from their breed to match by spelling.
BREEDS = ["Husky", "Labrador", "Beagle", "Poodle", "Boxer", "Dalmatian", "Rottweiler", "Collie",
          "Spaniel", "Terrier", "Greyhound", "Whippet", "Shepherd", "Pointer", "Setter", "Samoyed"]
BREED_ALIASES = {"lab": "Labrador", "alsatian": "Shepherd"}
CLIENT_KEY = ["last_key", "first_key", "phone_key"]


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kennel_ledger")


def _title_words(c: Column) -> Column:
    return F.initcap(c)


def _clean_email(c: Column) -> Column:
    return collapse_runs(F.lower(c), "@")


def clean_ledger(df: DataFrame) -> DataFrame:
    """Trim text, blanks to NULL, title-case client names, repair e-mail addresses."""
    rules = {c: blank_to_null for c in TEXT_COLUMNS}
    rules["client_last"] = lambda c: _title_words(blank_to_null(c))
    rules["client_first"] = lambda c: _title_words(blank_to_null(c))
    rules["email"] = lambda c: _clean_email(blank_to_null(c))
    return cleaning.clean_strings(df, rules)


def kennel_clean_strings(spark: SparkSession, root: str) -> DataFrame:
    """The ledger's text fields cleaned, one row per ledger line."""
    return clean_ledger(_ledger(spark, root)).select("ledger_line", *TEXT_COLUMNS)


def _blank_sql(c):
    return f"NULLIF(TRIM({c}), '')"


def _title_sql(c):
    return (f"ARRAY_TO_STRING(LIST_TRANSFORM(STRING_SPLIT({c}, ' '), "
            f"lambda w: UPPER(LEFT(w, 1)) || LOWER(SUBSTRING(w, 2))), ' ')")


KENNEL_CLEAN_STRINGS_SQL = "SELECT ledger_line, " + ", ".join(
    (_title_sql(_blank_sql(c)) if c in ("client_last", "client_first")
     else f"REGEXP_REPLACE(LOWER({_blank_sql(c)}), '@{{2,}}', '@', 'g')" if c == "email"
     else _blank_sql(c)) + f" AS {c}" for c in TEXT_COLUMNS) + " FROM kennel_ledger"


def kennel_recode_flags(spark: SparkSession, root: str) -> DataFrame:
    """Sex and tattoo flags as booleans; unknown spellings are NULL."""
    return _ledger(spark, root).select(
        "ledger_line", recode("sex", SEX_FLAGS).alias("is_male"),
        recode("tattooed", TATTOO_FLAGS).alias("tattooed"))


def _case_sql(c, mapping):
    t = [k for k, v in mapping.items() if v]
    f = [k for k, v in mapping.items() if not v]
    q = lambda xs: ", ".join("'" + x + "'" for x in xs)
    return (f"CASE WHEN LOWER(TRIM({c})) IN ({q(t)}) THEN TRUE "
            f"WHEN LOWER(TRIM({c})) IN ({q(f)}) THEN FALSE END")


KENNEL_RECODE_FLAGS_SQL = (f"SELECT ledger_line, {_case_sql('sex', SEX_FLAGS)} AS is_male, "
                           f"{_case_sql('tattooed', TATTOO_FLAGS)} AS tattooed FROM kennel_ledger")


def canonical_breed(c) -> Column:
    return canonical_label(c, BREEDS, BREED_ALIASES, 2)


def kennel_breed_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Breed labels resolved against the vocabulary (edit distance <= 2, or an alias)."""
    return _ledger(spark, root).select("ledger_line", F.col("breed").alias("breed_raw"),
                                       canonical_breed("breed").alias("breed"))


_VOCAB_SQL = ", ".join(f"('{b}')" for b in BREEDS)
_BREED_SQL = f"""
CASE WHEN LOWER(TRIM(breed)) = 'lab' THEN 'Labrador' WHEN LOWER(TRIM(breed)) = 'alsatian' THEN 'Shepherd'
     ELSE (SELECT v.e FROM (VALUES {_VOCAB_SQL}) v(e)
           WHERE LEVENSHTEIN(LOWER(TRIM(breed)), LOWER(v.e)) <= 2
           ORDER BY LEVENSHTEIN(LOWER(TRIM(breed)), LOWER(v.e)), v.e LIMIT 1) END"""
KENNEL_BREED_CANONICAL_SQL = f"SELECT ledger_line, breed AS breed_raw, {_BREED_SQL} AS breed FROM kennel_ledger"

ADDRESS_PARTS = ["street", "postcode", "city", "country"]


def kennel_address_split(spark: SparkSession, root: str) -> DataFrame:
    """Client address split into street, postcode, city and country."""
    s = cleaning.split_column(_ledger(spark, root).select("ledger_line", "address"), "address", ",",
                              ADDRESS_PARTS, ok_name="address_ok")
    return s.select("ledger_line", *ADDRESS_PARTS, "parts", "address_ok")


KENNEL_ADDRESS_SPLIT_SQL = """
WITH p AS (SELECT ledger_line, address,
                  LIST_TRANSFORM(STRING_SPLIT(address, ','), lambda x: TRIM(x)) AS parts FROM kennel_ledger)
SELECT ledger_line,
       CASE WHEN LEN(parts) = 4 THEN parts[1] END AS street,
       CASE WHEN LEN(parts) = 4 THEN parts[2] END AS postcode,
       CASE WHEN LEN(parts) = 4 THEN parts[3] END AS city,
       CASE WHEN LEN(parts) = 4 THEN parts[4] END AS country,
       LEN(parts)::INTEGER AS parts, LEN(parts) = 4 AS address_ok
FROM p
"""


def kennel_sold_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Sale date text (ISO or month-name form) as a date."""
    return _ledger(spark, root).select("ledger_line", parse_date("sold_on").alias("sold_date"))


_SOLD_SQL = ("COALESCE(TRY_STRPTIME(TRIM(sold_on), '%Y-%m-%d')::DATE, "
             "TRY_STRPTIME(TRIM(sold_on), '%b %d, %Y')::DATE)")
KENNEL_SOLD_DATE_PARSE_SQL = f"SELECT ledger_line, {_SOLD_SQL} AS sold_date FROM kennel_ledger"


def client_keys(df: DataFrame) -> DataFrame:
    """Add the client key: trimmed lower-case names and the digits of the phone."""
    return df.withColumns({"last_key": F.lower(trim_ws("client_last")),
                           "first_key": F.lower(trim_ws("client_first")),
                           "phone_key": digits_only("phone")})


def _has_client() -> Column:
    return F.col("last_key").isNotNull() | F.col("first_key").isNotNull() | F.col("phone_key").isNotNull()


def kennel_client_merge(spark: SparkSession, root: str) -> DataFrame:
    """One surviving record per client (greatest ledger line wins)."""
    keyed = client_keys(_ledger(spark, root)).where(_has_client())
    m = cleaning.merge_entities(keyed, CLIENT_KEY, "ledger_line", ["address", "email"])
    return m.select(*CLIENT_KEY, "rows", F.col("survivor_ledger_line").alias("survivor_line"),
                    "address", "email")


_KEY_SQL = ("LOWER(TRIM(client_last)) AS last_key, LOWER(TRIM(client_first)) AS first_key, "
            "REGEXP_REPLACE(phone, '[^0-9]', '', 'g') AS phone_key")
KENNEL_CLIENT_MERGE_SQL = f"""
WITH k AS (SELECT *, {_KEY_SQL} FROM kennel_ledger),
c AS (SELECT * FROM k WHERE last_key IS NOT NULL OR first_key IS NOT NULL OR phone_key IS NOT NULL)
SELECT last_key, first_key, phone_key, COUNT(*)::BIGINT AS rows, MAX(ledger_line) AS survivor_line,
       ARG_MAX_NULL(address, ledger_line) AS address, ARG_MAX_NULL(email, ledger_line) AS email
FROM c GROUP BY last_key, first_key, phone_key
"""


def client_dimension(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(fact, dim)``: clients keyed 1, 2, ... by (last, first, phone) key, NULL first.

    The dimension carries the survivor's last, first, address, phone and email; the fact
    is every ledger row with ``client_id`` in place of the client columns.
    """
    keyed = client_keys(ledger)
    merged = cleaning.merge_entities(keyed.where(_has_client()), CLIENT_KEY, "ledger_line",
                                     ["client_last", "client_first", "address", "phone", "email"])
    dim = assign_keys(merged, [F.col(c).asc_nulls_first() for c in CLIENT_KEY], "client_id")
    d = dim.select(*[F.col(c).alias(f"_d_{c}") for c in CLIENT_KEY], "client_id")
    cond = None
    for c in CLIENT_KEY:
        e = F.col(c).eqNullSafe(F.col(f"_d_{c}"))
        cond = e if cond is None else cond & e
    # Rows without a client skip the join: their keys are all equal, so joining them
    # would pile them into a single task.
    with_client = keyed.where(_has_client()).join(d, cond, "left").drop(*[f"_d_{c}" for c in CLIENT_KEY])
    without = keyed.where(~_has_client()).withColumn("client_id", F.lit(None).cast("bigint"))
    fact = with_client.unionByName(without).drop(
        *CLIENT_KEY, "client_last", "client_first", "address", "phone", "email")
    return fact, dim


def kennel_client_dimension(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the client dimension and the fact; return each ledger line's client id."""
    dest = dest or fresh_dir(spark, "kennel_clients")
    fact, dim = client_dimension(_ledger(spark, root))
    dim.select("client_id", "client_last", "client_first", "address", "phone", "email",
               *CLIENT_KEY).write.mode("overwrite").parquet(f"{dest}/client")
    fact.write.mode("overwrite").parquet(f"{dest}/ledger")
    return spark.read.parquet(f"{dest}/ledger").select("ledger_line", "client_id")


KENNEL_CLIENT_DIMENSION_SQL = f"""
WITH k AS (SELECT ledger_line, {_KEY_SQL} FROM kennel_ledger),
d AS (SELECT last_key, first_key, phone_key,
             ROW_NUMBER() OVER (ORDER BY last_key NULLS FIRST, first_key NULLS FIRST, phone_key NULLS FIRST)::BIGINT AS client_id
      FROM (SELECT DISTINCT last_key, first_key, phone_key FROM k
            WHERE last_key IS NOT NULL OR first_key IS NOT NULL OR phone_key IS NOT NULL))
SELECT k.ledger_line, d.client_id FROM k LEFT JOIN d
  ON k.last_key IS NOT DISTINCT FROM d.last_key AND k.first_key IS NOT DISTINCT FROM d.first_key
 AND k.phone_key IS NOT DISTINCT FROM d.phone_key
 AND (k.last_key IS NOT NULL OR k.first_key IS NOT NULL OR k.phone_key IS NOT NULL)
"""


def _at_signs(c: Column) -> Column:
    return F.length(c) - F.length(F.regexp_replace(c, "@", ""))


def ledger_rules(df: DataFrame) -> dict[str, Column]:
    flag = F.try_element_at(F.create_map(*[x for k, v in TATTOO_FLAGS.items() for x in (F.lit(k), F.lit(v))]),
                            F.lower(trim_ws("tattooed")))
    sold = parse_date("sold_on")
    email = trim_ws("email")
    return {
        "tattoo_mismatch": (flag & F.col("tattoo_no").isNull()) | (~flag & F.col("tattoo_no").isNotNull()),
        "sold_before_born": F.col("born").isNotNull() & sold.isNotNull() & (sold < F.col("born")),
        "price_missing": F.col("price").isNull(),
        "email_invalid": (email != "") & (_at_signs(email) != 1),
    }


def kennel_row_checks(spark: SparkSession, root: str) -> DataFrame:
    """One row per (ledger line, broken rule)."""
    df = _ledger(spark, root)
    return integrity.check_rows(df, ["ledger_line"], ledger_rules(df))


_TATTOO_SQL = _case_sql("tattooed", TATTOO_FLAGS)
KENNEL_ROW_CHECKS_SQL = f"""
WITH l AS (SELECT *, {_TATTOO_SQL} AS flag, {_SOLD_SQL} AS sold, TRIM(email) AS em FROM kennel_ledger)
SELECT ledger_line, 'tattoo_mismatch' AS rule FROM l
 WHERE (flag AND tattoo_no IS NULL) OR (NOT flag AND tattoo_no IS NOT NULL)
UNION ALL SELECT ledger_line, 'sold_before_born' FROM l WHERE born IS NOT NULL AND sold IS NOT NULL AND sold < born
UNION ALL SELECT ledger_line, 'price_missing' FROM l WHERE price IS NULL
UNION ALL SELECT ledger_line, 'email_invalid' FROM l
 WHERE em <> '' AND LENGTH(em) - LENGTH(REPLACE(em, '@', '')) <> 1
"""


def migrate_dogs(df: DataFrame) -> DataFrame:
    """Dog rows in the later schema: no tattoo flag, tattoo number as text, whole-unit price."""
    return df.select(
        "ledger_line", "dog_name", "breed", "sex", F.abs("tattoo_no").cast("string").alias("tattoo_no"),
        "born", "coat", F.round(F.col("price"), 0).cast("decimal(10,0)").alias("price"))


def kennel_schema_migrate(spark: SparkSession, root: str) -> DataFrame:
    """Dog rows moved to the later ledger schema."""
    return migrate_dogs(_ledger(spark, root))


KENNEL_SCHEMA_MIGRATE_SQL = """
SELECT ledger_line, dog_name, breed, sex, ABS(tattoo_no)::VARCHAR AS tattoo_no, born, coat,
       ROUND(price, 0)::DECIMAL(10,0) AS price FROM kennel_ledger
"""


def kennel_breed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and mean price per canonical breed and sale year."""
    df = _ledger(spark, root).select(canonical_breed("breed").alias("breed"),
                                     F.year(parse_date("sold_on")).alias("year"), "price")
    return df.groupBy("breed", "year").agg(F.count(F.lit(1)).alias("sales"),
                                           (F.sum("price").cast("double") / F.nullif(F.count("price"), F.lit(0))).alias("avg_price"))


KENNEL_BREED_SALES_SQL = f"""
SELECT {_BREED_SQL} AS breed, YEAR({_SOLD_SQL})::INTEGER AS year, COUNT(*)::BIGINT AS sales,
       AVG(price)::DOUBLE AS avg_price
FROM kennel_ledger GROUP BY 1, 2
"""


def cleanup_migration(ledger: DataFrame) -> dict[str, DataFrame]:
    """The whole clean-up: cleaned strings, recoded flags, canonical breeds in a breed
    table, clients in a client table with split addresses, dogs in the later schema with
    keys to both."""
    is_male = recode("sex", SEX_FLAGS)
    clean = clean_ledger(ledger).withColumns({
        "sex": F.when(is_male, F.lit("male")).when(~is_male, F.lit("female")),
        "breed": canonical_breed("breed"),
    })
    fact, clients = client_dimension(clean)
    breeds = assign_keys(fact.select("breed").where(F.col("breed").isNotNull()).distinct(),
                         ["breed"], "breed_id")
    # Breeds come from a fixed vocabulary, so the breed table is a bounded broadcast.
    dogs = fact.join(F.broadcast(breeds), "breed", "left").select(
        "ledger_line", "dog_name", "breed_id", "sex",
        F.abs("tattoo_no").cast("string").alias("tattoo_no"), "born", "coat",
        F.round(F.col("price"), 0).cast("decimal(10,0)").alias("price"), "client_id",
        parse_date("sold_on").alias("sold_on"))
    clients = cleaning.split_column(clients, "address", ",", ADDRESS_PARTS, ok_name="address_ok")
    return {"dog": dogs, "client": clients.drop(*CLIENT_KEY), "breed": breeds}


def kennel_cleanup_migration(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the dog, client and breed tables; return the dog table."""
    dest = dest or fresh_dir(spark, "kennel_migration")
    tables = cleanup_migration(_ledger(spark, root))
    write_tables({f"{dest}/{name}": (df, None) for name, df in tables.items()})
    return spark.read.parquet(f"{dest}/dog")


def kennel_cleanup_migration_counts(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the dog, client and breed tables; how many rows each has."""
    dest = dest or fresh_dir(spark, "kennel_migration")
    kennel_cleanup_migration(spark, root, dest)
    counts = [spark.read.parquet(f"{dest}/{name}").agg(F.lit(f"{name}s").alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for name in ("dog", "client", "breed")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


KENNEL_CLEANUP_MIGRATION_COUNTS_SQL = f"""
SELECT 'dogs' AS table_name, COUNT(*)::BIGINT AS rows FROM kennel_ledger
UNION ALL SELECT 'clients', COUNT(*)::BIGINT FROM
  (SELECT DISTINCT NULLIF(last_key, '') AS a, NULLIF(first_key, '') AS b, NULLIF(phone_key, '') AS c FROM (SELECT {_KEY_SQL} FROM kennel_ledger))
  WHERE a IS NOT NULL OR b IS NOT NULL OR c IS NOT NULL
UNION ALL SELECT 'breeds', COUNT(DISTINCT {_BREED_SQL})::BIGINT FROM kennel_ledger
"""


def kennel_duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales typed more than once under new ledger lines.

    A sale is identified by the dog's name (trimmed, lower-cased), its birth date, the
    digits of the client's phone, the price and the sale date (in either of its forms, or
    its trimmed text if it is none); other
    fields of a retyped sale may differ (a coat colour typed differently, say).  One row
    per sale found on two or more lines, with its first and last line and the number of
    copies.  An aggregate, so a sale typed many times is reduced map-side."""
    df = _ledger(spark, root)
    keys = [F.lower(trim_ws("dog_name")).alias("dog_key"), F.col("born"),
            digits_only("phone").alias("phone_key"), F.col("price"),
            F.coalesce(parse_date("sold_on").cast("string"), trim_ws("sold_on")).alias("sold_key")]
    return (df.groupBy(*keys)
            .agg(F.min("ledger_line").alias("first_line"), F.max("ledger_line").alias("last_line"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("first_line", "last_line", "copies", "dog_key", "born", "sold_key"))


KENNEL_DUPLICATE_SALES_SQL = f"""
SELECT MIN(ledger_line) AS first_line, MAX(ledger_line) AS last_line, COUNT(*)::BIGINT AS copies,
       LOWER(TRIM(dog_name)) AS dog_key, born, COALESCE(({_SOLD_SQL})::DATE::VARCHAR, TRIM(sold_on)) AS sold_key
FROM kennel_ledger
GROUP BY LOWER(TRIM(dog_name)), born, REGEXP_REPLACE(phone, '[^0-9]', '', 'g'), price, COALESCE(({_SOLD_SQL})::DATE::VARCHAR, TRIM(sold_on))
HAVING COUNT(*) > 1
"""


def fill_register(ledger: DataFrame, register: str) -> None:
    """Create the dog register at ``register`` and fill it by two inserts: first the sold
    dogs, then the others without naming a sale date.  ``dog_id`` is numbered on from one
    insert to the next, in the order of ledger lines."""
    schema = StructType([StructField("dog_id", LongType())] + ledger.schema.fields)
    create_table(ledger.sparkSession, register, schema)
    for dogs in (ledger.where("sold_on is not null"), ledger.where("sold_on is null").drop("sold_on")):
        append_rows(dogs, register, schema, serial="dog_id", order=["ledger_line"])


def kennel_dog_register(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The dog register after two inserts of ledger rows, sold dogs first."""
    register = f"{dest or fresh_dir(spark, 'kennel_register')}/dog_register"
    fill_register(_ledger(spark, root), register)
    return spark.read.parquet(register)


KENNEL_DOG_REGISTER_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY sold_on IS NULL, ledger_line)::BIGINT AS dog_id, * FROM kennel_ledger
"""


def kennel_client_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each client lived at one address, by the days of their sales.

    Of several sales on one day the last ledger line counts.  A period ends on the day that
    the next one begins; the last one is open.  Rows without a client, day or address are
    left out, and a return to an earlier address is a new period.
    """
    address = trim_ws("address")
    sales = client_keys(_ledger(spark, root)).withColumns({"day": parse_date("sold_on"), "address": address}).where(
        _has_client() & F.col("day").isNotNull() & (F.col("address") != ""))
    days = sales.groupBy(*CLIENT_KEY, "day").agg(F.max_by("address", "ledger_line").alias("address"))
    client = Window.partitionBy(*CLIENT_KEY).orderBy("day")
    moved = ~F.coalesce(F.lower("address") == F.lag(F.lower("address")).over(client), F.lit(False))
    return (days.withColumn("moved", moved).where("moved").withColumn("valid_to", F.lead("day").over(client))
            .select(*CLIENT_KEY, F.col("day").alias("valid_from"), "valid_to", "address"))


KENNEL_CLIENT_HISTORY_SQL = f"""
WITH s AS (SELECT {_KEY_SQL}, {_SOLD_SQL} AS day, TRIM(address) AS address, ledger_line FROM kennel_ledger),
d AS (SELECT last_key, first_key, phone_key, day, ARG_MAX(address, ledger_line) AS address FROM s
      WHERE day IS NOT NULL AND address <> '' AND (last_key IS NOT NULL OR first_key IS NOT NULL OR phone_key IS NOT NULL) GROUP BY ALL),
m AS (SELECT *, LOWER(address) IS DISTINCT FROM LOWER(LAG(address) OVER (PARTITION BY last_key, first_key, phone_key ORDER BY day)) AS moved FROM d)
SELECT last_key, first_key, phone_key, day::DATE AS valid_from,
       (LEAD(day) OVER (PARTITION BY last_key, first_key, phone_key ORDER BY day))::DATE AS valid_to, address FROM m WHERE moved
"""


def kennel_household_groups(spark: SparkSession, root: str) -> DataFrame:
    """The household of each sale: the first ledger line among all sales that share a phone,
    an e-mail or an address with it, directly or through others."""
    shared = {"phone": digits_only("phone"), "email": F.regexp_replace(F.lower(trim_ws("email")), "@+", "@"), "address": F.lower(trim_ws("address"))}
    return linked_rows(_ledger(spark, root), "ledger_line", shared).toDF("ledger_line", "household")
