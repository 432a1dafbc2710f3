"""Personal data and secrets: each is replaced by a keyed surrogate of its kind.

Found are e-mail addresses, IPv4 addresses, telephone numbers, payment card
numbers, passwords and access tokens, and names of people (a given name from
``GIVEN_NAMES`` before a surname, or a title before a surname). A surrogate

* is computed from a secret key and the entity, so that the same entity has the
  same surrogate in every document and in any spelling (case, punctuation of a
  number), without a table of originals to keep;
* looks alike: digits stand for digits, capital letters for capitals, and
  punctuation stays; hexadecimal stays hexadecimal, an IP address stays valid. A
  given name becomes one of the same gender and script, and a surname has its own
  surrogate, so that "Anna Weber" and "Mrs Weber" still name one person;
* is distinct: if two entities of the corpus would share one, or if it is itself
  found in the corpus, all but the first are drawn again. Given names, of which
  there are few, may share one.

Texts without an entity are returned as they are, and never shuffled.

Defined cases: a null text stays null and an empty one empty. Repeated rows are treated
alike. An empty table gives an empty result. Further columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitescope.session import cut_lineage

#: Given names by gender and script.
GIVEN_NAMES = {
    ("female", "latin"): ["Alice", "Anna", "Carmen", "Claire", "Emily", "Emma", "Hannah", "Julia", "Laura", "Maria", "Olivia", "Sophie"],
    ("male", "latin"): ["Carlos", "David", "Hans", "James", "John", "Louis", "Michael", "Pablo", "Peter", "Pierre", "Robert", "Thomas"],
    ("female", "cyrillic"): ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга"],
    ("male", "cyrillic"): ["Алексей", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей"],
}
TITLES = ["Dr", "Frau", "Herr", "Madame", "Miss", "Monsieur", "Mr", "Mrs", "Ms", "Señor", "Señora"]
SYLLABLES = {
    "latin": ["bar", "den", "fal", "gor", "hal", "kem", "lin", "mar", "nor", "pel", "ros", "sol", "tam", "ver", "wen", "zan"],
    "cyrillic": ["бар", "ден", "вол", "гор", "зим", "кал", "лин", "мар", "нов", "пел", "рос", "сол", "там", "вер", "жук", "зан"],
}

SURNAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
#: What each kind of entity looks like. Where two could start, the first of the list is taken.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": (r"(?<=(?i:password|passwd|secret|token|api[_-]?key)[^\p{L}\p{N}\s]{0,3}\s?[=:][^\p{L}\p{N}\s]{0,3}\s?[\"']?)[\p{L}\p{N}_+/.-]{6,}"
               r"|(?<![\p{L}\p{N}])(?=[a-fA-F]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\p{N}])"),
    "ip": r"(?<![\d.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\d)",
    # International, with any grouping; then national: by area code, with a leading 0, and with a leading 8.
    "phone": (r"(?<![\p{L}\p{N}])\+\d{1,3}[^\p{L}\p{N}\s]{0,3}[ .-]?\(?\d{2,4}\)?[^\p{L}\p{N}\s]{0,3}[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
              r"|(?<![\p{L}\p{N}])\+\d(?:[ .()/-]{0,3}\d){7,14}(?!\d)"
              r"|\(\d{3}\)[^\p{L}\p{N}\s]{0,3} ?\d{3}[ .-]\d{4}(?!\d)"
              r"|(?<![\p{L}\p{N}]|\d[.,-])(?:(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"
              r"|0\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})|(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,4}"
              r"|8[ -]?(?:\(\d{3}\)|\d{3})[ -]\d{3}[ -]\d\d[ -]\d\d)(?![\p{L}\p{N}]|[.,-]\d)"),
    "card": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "person": (rf"(?<!\p{{L}})(?:{'|'.join(x for names in GIVEN_NAMES.values() for x in names)}) {SURNAME}(?!\p{{L}})"
               rf"|(?<!\p{{L}})(?:{'|'.join(TITLES)})\.? {SURNAME}(?!\p{{L}})"),
}
ENTITY = "|".join(f"(?:{x})" for x in PATTERNS.values())
#: Every entity holds one of these, which most texts don't.
HINT = r"[0-9@]|(?i:password|passwd|secret|token|key)|" + PATTERNS["person"]


def kind_of(entity: Column) -> Column:
    """Which pattern an entity matches as a whole; what only its surroundings give away is a secret."""
    whole = {k: entity.rlike(f"^(?:{x})$") for k, x in PATTERNS.items() if k != "secret"}
    return reduce(lambda rest, k: F.when(whole[k], k).otherwise(rest), reversed(list(whole)), F.lit("secret"))


def identity_of(kind: Column, entity: Column) -> Column:
    """One spelling of an entity: only digits of numbers, the surname of a person, all in lower case."""
    return F.lower(F.when(kind.isin("phone", "card"), F.regexp_replace(entity, r"\D", ""))
                   .when(kind == "person", F.element_at(F.split(entity, " "), -1)).otherwise(entity))


def draw(key: str, kind: Column, identity: Column, attempt: Column) -> Column:
    """Sixteen-digit blocks of a keyed hash, as long as the identity: one number from 0 to 255 per character."""
    block = lambda i: F.sha2(F.concat_ws("\x1f", F.lit(key), kind, identity, attempt, i), 256)
    return F.array_join(F.transform(F.sequence(F.lit(0), F.floor(F.length(identity) / 32).cast("int")), block), "")


def number_at(stream: Column, place: Column) -> Column:
    """The number from 0 to 255 at ``place`` of a drawn stream."""
    return F.conv(F.substring(stream, place * 2 + 1, F.lit(2)), 16, 10).cast("int")


def one_of(options: list[str], number: Column) -> Column:
    """The option that ``number`` picks."""
    return F.element_at(F.array(*map(F.lit, options)), (number % len(options) + 1).cast("int"))


def surrogate(kind: Column, entity: Column, stream: Column, key: str) -> Column:
    """The replacement of ``entity`` that ``stream`` gives."""
    hexadecimal = (kind == "secret") & F.lower(entity).rlike("^[0-9a-f]+$")
    keeps = F.when(kind == "email", F.length(entity) - F.length(F.substring_index(entity, ".", -1))).otherwise(F.length(entity))

    def fill(done: Column, character: Column) -> Column:
        number = number_at(stream, done["used"])
        letter = F.char(F.lit(97) + number % F.when(hexadecimal, 6).otherwise(26))
        new = (F.when(done["place"] >= keeps, character).when(character.rlike(r"\d"), (number % 10).cast("string"))
               .when(character.rlike(r"\p{Lu}"), F.upper(letter)).when(character.rlike(r"\p{L}"), letter).otherwise(character))
        return F.struct(F.concat(done["text"], new).alias("text"), (done["place"] + 1).alias("place"),
                        (done["used"] + character.rlike(r"[\p{L}\p{N}]").cast("int")).alias("used"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("place"), F.lit(0).alias("used"))
    filled = F.aggregate(F.filter(F.split(entity, ""), lambda x: x != ""), start, fill)["text"]
    address = F.concat_ws(".", *[(number_at(stream, F.lit(i)) % 254 + 1).cast("string") for i in range(4)])
    first = F.element_at(F.split(entity, " "), 1)
    given = first  # a title stays
    for names in GIVEN_NAMES.values():
        given = F.when(first.isin(names), one_of(names, F.pmod(F.xxhash64(F.lit(key), first), F.lit(997)))).otherwise(given)
    surname = {script: F.initcap(F.concat(*[one_of(parts, number_at(stream, F.lit(i))) for i in range(4)]))
               for script, parts in SYLLABLES.items()}
    family = F.when(F.element_at(F.split(entity, " "), -1).rlike("[а-яА-Я]"), surname["cyrillic"]).otherwise(surname["latin"])
    return F.when(kind == "ip", address).when(kind == "person", F.concat_ws(" ", given, family)).otherwise(filled)


def distinct_draws(entities: DataFrame, key: str) -> DataFrame:
    """(kind, identity, stream) for each entity, drawn again until all surrogates are distinct and new.

    ``entities`` holds (kind, identity, entity), one spelling of each.
    """
    done, left, attempt = None, entities, 0
    taken = entities.select("kind", "identity")
    while True:
        drawn = left.withColumn("stream", draw(key, F.col("kind"), F.col("identity"), F.lit(attempt)))
        drawn = drawn.withColumn("new", identity_of(F.col("kind"), surrogate(F.col("kind"), F.col("entity"), F.col("stream"), key)))
        first = Window.partitionBy("kind", "new").orderBy("identity")
        used = taken.select("kind", F.col("identity").alias("new"), F.lit(True).alias("used")).distinct()
        drawn = cut_lineage(drawn.withColumn("place", F.row_number().over(first)).join(used, ["kind", "new"], "left")
                            .withColumn("fine", (F.col("place") == 1) & F.col("used").isNull()))
        fine = drawn.where("fine").select("kind", "identity", "stream")
        done = fine if done is None else done.unionByName(fine)
        left, attempt = drawn.where("not fine").select("kind", "identity", "entity"), attempt + 1
        if left.isEmpty():
            return done
        taken = taken.unionByName(drawn.where("fine").select("kind", F.col("new").alias("identity")))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with surrogates, and the kinds of what was replaced, for each row of ``docs``."""
    docs = docs.select("doc_id", "text")
    has = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ENTITY), F.lit(False))
    marked = cut_lineage(docs.where(has).select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("row"),
        F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("entities")))
    mentions = (marked.dropDuplicates(["row"]).select("row", F.posexplode("entities").alias("place", "entity"))
                .withColumn("kind", kind_of(F.col("entity"))).withColumn("identity", identity_of(F.col("kind"), F.col("entity"))))
    entities = cut_lineage(mentions.groupBy("kind", "identity").agg(F.min("entity").alias("entity")))
    mentions = mentions.join(distinct_draws(entities, key), ["kind", "identity"])
    replaced = mentions.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "place", surrogate(F.col("kind"), F.col("entity"), F.col("stream"), key).alias("new"), "kind"))).alias("found"))
    between = F.split("text", ENTITY, -1)
    whole = F.array_join(F.zip_with(between, "found.new", lambda text, new: F.concat(text, F.coalesce(new, F.lit("")))), "")
    return (docs.where(~has).withColumn("kinds", F.array().cast("array<string>"))
            .unionByName(marked.join(replaced, "row").select("doc_id", whole.alias("text"), F.col("found.kind").alias("kinds"))))


def private_data_replaced(spark: SparkSession, folder: str, key: str = "change me") -> DataFrame:
    """Every document with surrogates for its personal data and secrets, under a secret ``key``."""
    return replace_entities(spark.read.parquet(f"{folder}/documents.parquet"), key)
