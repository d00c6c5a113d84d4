"""Patterns for the supported kinds of personal data (PII), in Spark's regular expression syntax."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, by script and gender. A name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily
        Emma Hannah Helen Isabel Jane Jennifer Julia Karen Laura Linda Lucía Margaret Maria Marie
        Mary Monika Olivia Patricia Sabine Sarah Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Andrew Antonio Carlos Charles Daniel David François George Hans Henry
        Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Matthew Michael Miguel
        Paul Peter Pierre Richard Robert Stefan Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# Honorifics, and family name suffixes that indicate gender and are therefore preserved.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)
GENDERED_ENDINGS = "ová ska ski ев ева ин ина ов ова ская ский ας ης ος ου".split()

GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
CASED_LETTERS = r"\p{Ll}\p{Lu}"
CAPITALIZED_WORD = r"\p{Lu}\p{Ll}[\p{Ll}\p{Lu}]*+"
WORD_START = rf"(?<![{CASED_LETTERS}0-9])"
NUMBER_END = r"(?![0-9]|[.-][0-9])"
SECRET_NAME = "(?i:token|secret|passw(?:or)?d|(?:api|access)[_-]?key)"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"


class EntityPattern(NamedTuple):
    """A regex for one entity format. ``body`` is replaced; ``prefix`` and ``suffix`` are kept."""

    name: str
    body: str
    prefix: str = ""
    suffix: str = ""

    @property
    def pattern(self) -> str:
        """The regex for a full mention, with the prefix, body and suffix as capture groups."""
        return f"({self.prefix})({self.body})({self.suffix})"


# Order matters: if two patterns match at the same position, the first takes precedence.
IDENTIFIER_PATTERNS = (
    EntityPattern(
        "email",
        rf"[{CASED_LETTERS}0-9][{CASED_LETTERS}0-9._%+-]{{0,63}}+@[{CASED_LETTERS}0-9.-]{{1,253}}",
        suffix=rf"\.[{CASED_LETTERS}]{{2,24}}",
    ),
    EntityPattern(
        "secret",
        r"""(?=[^\s"'0-9]*+[0-9])[^\s"']{7,}[\p{Alnum}=]""",
        prefix=SECRET_NAME + r"""["']? {0,3}[:=] {0,3}["']?""",
    ),
    EntityPattern(
        "secret", r"[\w-]{15,}\p{Alnum}", prefix="AKIA|gh[oprsu]_|sk-|xox[abp]-"
    ),
    EntityPattern(
        "ip", rf"(?<![0-9]\.){OCTET}(?:\.{OCTET}){{3}}", suffix=r"(?![0-9]|\.[0-9])"
    ),
    EntityPattern("ssn", r"\d{3}-\d{2}-\d{4}", suffix=NUMBER_END),
    EntityPattern(
        "card",
        r"(?<![0-9]\.)\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        suffix=NUMBER_END,
    ),
    EntityPattern(
        "phone",
        r"(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        prefix=r"(?:\+?1[ .-]?)?",
        suffix=NUMBER_END,
    ),
    EntityPattern(
        "phone",
        r"\(?\d(?:[ .()-]{0,2}\d){6,11}",
        prefix=r"\+(?:[17]|\d{2,3}(?=[ .-])|\d{2})[ .-]?",
        suffix=NUMBER_END,
    ),
)
NAME_PATTERNS = (
    EntityPattern("given_name", GIVEN_NAME_PATTERN),
    EntityPattern(
        "family_name",
        rf"\p{{Lu}}[{CASED_LETTERS}]+?",
        suffix=f"(?:{'|'.join(GENDERED_ENDINGS)})?",
    ),
)
NUMERIC_KINDS = ("ssn", "card", "phone")

# Captures up to three capitalized words that follow a title or start with a known given name.
PERSON_PATTERN = (
    rf"(?=\p{{Lu}}){WORD_START}(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}"
    rf"|(?=(?:{GIVEN_NAME_PATTERN}) \p{{Lu}}\p{{Ll}}))"
    rf"({CAPITALIZED_WORD}(?:[ -]{CAPITALIZED_WORD}){{0,2}})"
)


def extract_person_names(text: Column) -> Column:
    """Return the distinct words of the person names in a text as a regex alternation."""
    name_parts = F.split(
        F.array_join(F.regexp_extract_all(text, F.lit(PERSON_PATTERN), 1), " "), "[ -]"
    )
    return F.array_join(F.array_distinct(name_parts), "|")


def build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches all identifiers and every mention of the given person ``names``."""
    identifier_regex = "|".join(
        f"(?:{p.prefix})(?:{p.body})(?:{p.suffix})" for p in IDENTIFIER_PATTERNS
    )
    name_regex = F.when(
        names != "",
        F.format_string(rf"|(?=\p{{Lu}})(?:%s)(?![{CASED_LETTERS}])", names),
    )
    return F.concat_ws(
        "", F.lit(f"{WORD_START}(?:{identifier_regex}"), name_regex, F.lit(")")
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``prefix``, ``body`` and ``suffix``."""

    def try_parse(entity: EntityPattern) -> Column:
        regex = f"^{entity.pattern}$"
        groups = enumerate(("prefix", "body", "suffix"), start=1)
        fields = (
            F.regexp_extract(mention, regex, group).alias(name)
            for group, name in groups
        )
        return F.when(
            mention.rlike(regex), F.struct(F.lit(entity.name).alias("kind"), *fields)
        )

    return F.coalesce(*map(try_parse, IDENTIFIER_PATTERNS + NAME_PATTERNS))


def normalize_entity(kind: Column, body: Column) -> Column:
    """Return an entity's canonical form: digits only for numeric kinds, lowercase for emails."""
    digits = F.regexp_replace(body, "[^0-9]", "")
    return (
        F.when(kind.isin(*NUMERIC_KINDS), digits)
        .when(kind == "email", F.lower(body))
        .otherwise(body)
    )
