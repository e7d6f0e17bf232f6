"""Reference data for personal names in each supported script. All names are lowercase."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

# Entity kinds for names. `GIVEN` is a given name whose gender cannot be inferred from its text.
FEMALE, MALE, GIVEN, SURNAME = NAME_KINDS = (
    "female_name",
    "male_name",
    "given_name",
    "surname",
)


@dataclass(frozen=True)
class Script:
    """Common given names, plus the letters and suffixes used to generate synthetic names.

    ``inflections`` are the gender-specific surname suffixes.
    """

    given_names: dict[str, list[str]]
    consonants: str
    vowels: str
    endings: dict[str, list[str]]
    inflections: list[str]


SCRIPTS = {
    "LATIN": Script(
        given_names={
            FEMALE: """alice amanda anna barbara camille carmen charlotte claire elizabeth emily
                emma fatima hannah helga isabel jane jennifer jessica julia karen laura linda lisa
                lucía margaret maria maría marie mary monika olivia patricia priya sarah sophie
                susan ursula""".split(),
            MALE: """ahmed andrew antonio carlos charles daniel david françois george hans jacques
                james javier john josé joseph juan jürgen klaus luis matthew michael miguel mohammed
                paul pedro peter pierre rahul richard robert stefan steven thomas william
                wolfgang""".split(),
        },
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        endings={
            FEMALE: ["lia", "na", "ra", "ssa"],
            MALE: ["do", "mund", "nard", "rick"],
            GIVEN: ["bin", "len", "ry", "sey"],
            SURNAME: ["ford", "ley", "mann", "rez", "son", "ton"],
        },
        inflections=["ova", "ov", "ska", "ski"],
    ),
    "CYRILLIC": Script(
        given_names={
            FEMALE: "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна".split(),
            MALE: """александр алексей андрей владимир дмитрий иван михаил николай павел
                сергей""".split(),
        },
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        endings={
            FEMALE: ["лина", "слава"],
            MALE: ["мир", "слав"],
            GIVEN: ["ня", "ша"],
            SURNAME: ["нко", "чук"],
        },
        inflections=["ова", "ов", "ева", "ев", "ина", "ин", "ская", "ский"],
    ),
    "GREEK": Script(
        given_names={
            FEMALE: "αγγελική βασιλική δήμητρα ελένη κατερίνα μαρία σοφία".split(),
            MALE: "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
        },
        consonants="βγδκλμνπρτ",
        vowels="αειο",
        endings={
            FEMALE: ["νία", "ρίνα"],
            MALE: ["κλής", "νδρος"],
            GIVEN: ["λί", "ρί"],
            SURNAME: ["λάς", "ρές"],
        },
        inflections=["ος", "ου", "ης", "η"],
    ),
}

# Honorifics mapped to the gender they imply. An unknown name after "Dr" has no inferred gender.
HONORIFICS = {
    **dict.fromkeys(
        ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"], FEMALE
    ),
    **dict.fromkeys(["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr"], MALE),
    **dict.fromkeys(["госпожа", "Госпожа", "κυρία", "Κυρία"], FEMALE),
    **dict.fromkeys(["господин", "Господин", "κύριος", "Κύριος"], MALE),
    **dict.fromkeys(["Dr", "Prof"], GIVEN),
}

# Particles that may precede a surname. They are not identifying, so they are left unchanged.
SURNAME_PARTICLES = "al bin da de del den der di dos du la le van von".split()

# Self-introduction phrases in several languages.
INTRODUCTION_PHRASES = [
    "my name is",
    "ich heiße",
    "mein name ist",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
]

GENDER_BY_GIVEN_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names
}


def detect_script(name: str) -> Script | None:
    """Return the script of the name's first letter, or None if it is unsupported."""
    return SCRIPTS.get(unicodedata.name(name[0], "").partition(" ")[0])
