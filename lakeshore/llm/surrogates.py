"""Personal data replaced by made-up data of the same kind.

E-mail and network addresses, phone, card, account and social security numbers
and names after a title get surrogates drawn from a hash of a secret key and
the entity. A surrogate keeps the entity's format; a name keeps its title, its
script and a first name of the title's gender. One person or number has the
same surrogate everywhere, however it is punctuated. Two never share one: the
surrogates of all distinct entities are compared, and those that meet another
are drawn again. Everything is built-in SQL functions.

Odd input: NULL stays NULL and empty texts stay empty. Repeated rows are each
returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import cut, read_table

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
NUMBERS = (r"(?<![\w])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",  # bank account
           r"(?<!\d)(?:\d{4}[ -]?){3}\d{4}(?!\d)",  # card
           r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",  # phone
           r"\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)", r"(?<!\d)\d{3}[.-]\d{3}[.-]\d{4}(?!\d)",
           r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)")  # social security
WOMEN = r"(?:Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|Госпожа)\.? "
MEN = r"(?:Mr|Mister|Herr|Monsieur|Señor|Sr|Господин)\.? "
NAME = rf"(?<!\w)(?:{WOMEN}|{MEN})\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"
ENTITY = "|".join([EMAIL, ADDRESS, *NUMBERS, NAME])

WOMENS_NAMES = ["Anna", "Clara", "Elena", "Irina", "Julia", "Laura", "Maria", "Nina"]
MENS_NAMES = ["Adam", "Boris", "Daniel", "Felix", "Ivan", "Martin", "Oskar", "Viktor"]
SYLLABLES = ["ba", "do", "fe", "gi", "ka", "lu", "me", "no", "pa", "ri", "so", "ta", "ve", "zu", "mi", "ro"]
LATIN, CYRILLIC = "abdefgiklmnoprstuvzABDEFGIKLMNOPRSTUVZj", "абдефгиклмнопрстувзАБДЕФГИКЛМНОПРСТУВЗй"


def identity(entity: Column) -> Column:
    """What makes two mentions the same: all their digits, or letters, without
    punctuation. A phone number without a country code is one of country 1."""
    digits = F.regexp_replace(entity, r"\D", "")
    return (F.when(entity.contains("@") | entity.rlike(f"^{ADDRESS}$"), F.lower(entity))
            .when(entity.startswith("+1"), F.substr(digits, F.lit(2)))
            .when(entity.startswith("+"), F.concat(F.lit("+"), digits))
            .when(entity.rlike(r"^[A-Z]{2}\d{2}"), F.replace(entity, F.lit(" "), F.lit("")))
            .when(digits != "", digits).otherwise(F.regexp_replace(entity, r"\.", "")))


def noise(who: Column, key: str, draw: Column) -> Column:
    """64 hex digits for the `draw`-th surrogate of an identity."""
    return F.sha2(F.concat_ws("|", F.lit(key), who, draw.cast("string")), 256)


def surrogate(entity: Column, noise: Column) -> Column:
    """What the noise makes of an entity."""
    def number(at: int, below: int) -> Column:
        return F.conv(F.substring(noise, at, 4), 16, 10).cast("int") % below

    def pick(words: list[str], at: int) -> Column:
        return F.element_at(F.array(*map(F.lit, words)), number(at, len(words)) + 1)

    letters = F.translate(F.substring(noise, 1, 14), "0123456789", "ghijklmnop")
    email = F.concat(letters, F.lit("@example."), F.regexp_extract(entity, r"([^.]+)$", 1))
    address = F.concat_ws(".", *[number(at, 256).cast("string") for at in (1, 5, 9, 13)])
    # Digits are dealt from the end, so that a country code in front changes none.
    stream = F.translate(noise, "abcdef", "246813")
    digits = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(
        c.rlike(r"^\d$") & ~(entity.startswith("+") & (i < 2)),
        F.substr(stream, F.length(F.regexp_replace(F.substr(entity, i + 1), r"\D", "")), F.lit(1))).otherwise(c)), "")
    title = F.regexp_extract(entity, f"^(?:{WOMEN}|{MEN})", 0)
    first = F.when(title.rlike(f"^{WOMEN}"), pick(WOMENS_NAMES, 1)).otherwise(pick(MENS_NAMES, 1))
    # Seven syllables make 16^7 surnames, more than any corpus has.
    last = F.initcap(F.concat(*[pick(SYLLABLES, at) for at in range(5, 33, 4)]))
    full = F.when(F.substr(entity, F.length(title) + 1).contains(" "), F.concat_ws(" ", first, last)).otherwise(last)
    name = F.concat(title, F.when(entity.rlike(r"\p{IsCyrillic}"), F.translate(full, LATIN, CYRILLIC)).otherwise(full))
    return (F.when(entity.contains("@"), email).when(entity.rlike(f"^{ADDRESS}$"), address)
            .when(title != "", name).otherwise(digits))


def redraws(entities: DataFrame, key: str) -> DataFrame:
    """(identity, draw) of the entities whose first surrogate is another's
    surrogate or another real entity; `entities` has `identity` and `entity`."""
    real = cut(entities.groupBy("identity").agg(F.min("entity").alias("entity")).withColumn("draw", F.lit(0)))
    drawn = real
    while True:
        # Columns of their own keep each step from being worked out again by the next.
        made = cut(drawn.withColumn("noise", noise(F.col("identity"), key, F.col("draw")))
                   .withColumn("text", surrogate(F.col("entity"), F.col("noise")))
                   .select("identity", "draw", identity(F.col("text")).alias("made")))
        # The earliest draw keeps a shared surrogate; ties go to the smallest identity.
        owners = made.groupBy("made").agg(F.min(F.struct("draw", "identity")).alias("owner"), F.count("*").alias("n"))
        lost = (made.join(owners.where("n > 1"), "made").where("identity <> owner.identity").select("identity")
                .unionByName(made.join(real.select(F.col("identity").alias("made")), "made", "left_semi")
                             .select("identity")).distinct().withColumn("again", F.lit(1)))
        lost = cut(lost)
        if lost.isEmpty():
            return drawn.where("draw > 0").select("identity", "draw")
        drawn = cut(drawn.join(lost, "identity", "left")
                    .select("identity", "entity", (F.col("draw") + F.coalesce("again", F.lit(0))).alias("draw")))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`docs` with surrogates in `text` and their number in `n_entities`."""
    found = F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0))
    mentions = cut(docs.select(F.xxhash64(text).alias("_text"), F.explode(found).alias("entity"))
                   .select("_text", identity(F.col("entity")).alias("identity"), "entity"))
    # Texts with a redrawn entity are few; the others meet no partner here.
    own = (mentions.select("_text", "identity").distinct().join(redraws(mentions, key), "identity").groupBy("_text")
           .agg(F.map_from_entries(F.collect_list(F.struct("identity", "draw"))).alias("_draws")))
    noises = F.transform(F.transform("_found", identity), lambda who: noise(
        who, key, F.coalesce(F.try_element_at(F.col("_draws"), who), F.lit(0))))
    joined = F.array_join(F.zip_with(F.split(F.col(text), ENTITY, -1), F.zip_with("_found", noises, surrogate),
                                     lambda plain, new: F.concat(plain, F.coalesce(new, F.lit("")))), "")
    return (docs.join(own, F.xxhash64(text) == F.col("_text"), "left").withColumn("_found", found)
            .withColumns({text: F.when(F.size("_found") > 0, joined).otherwise(F.col(text)),
                          "n_entities": F.coalesce(F.size("_found"), F.lit(0)).cast("long")})
            .drop("_text", "_draws", "_found"))


def document_surrogates(spark: SparkSession, folder: str, key: str = "change me") -> DataFrame:
    """Every document with personal data replaced. Give a key of your own: who
    knows it can test guesses."""
    return replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), key)
