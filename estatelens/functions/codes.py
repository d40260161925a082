"""Fixed code lists and lookup maps, as literal Spark maps."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Building types and their stored codes.
BUILDING_TYPES = {"HOUSE": 1, "APARTMENT": 2, "BUILDING": 3, "LAND": 4, "PARKING": 5,
                  "OFFICE": 6, "SHOP": 7, "WAREHOUSE": 8, "OTHER": 9}

# Portal property labels (lower case) and the building type each stands for.
PORTAL_LABELS = {
    "house": "HOUSE", "townhouse": "HOUSE", "castle": "HOUSE",
    "flat": "APARTMENT", "apartment": "APARTMENT", "loft": "APARTMENT",
    "programme": "BUILDING", "immeuble": "BUILDING", "building": "BUILDING",
    "terrain": "LAND", "land": "LAND",
    "parking": "PARKING",
    "office": "OFFICE", "bureau": "OFFICE",
    "commerce": "SHOP", "shop": "SHOP", "local_commercial": "SHOP",
    "entrepot": "WAREHOUSE", "warehouse": "WAREHOUSE",
    "other": "OTHER",
}

# Open-register property kinds and the building code the sales feed sends;
# any other kind is sent with the default code.
DVF_TYPE_CODES = {"Appartement": 1, "Maison": 2}
DVF_DEFAULT_TYPE_CODE = 1

# Energy (DPE) and greenhouse-gas (GES) classes, best to worst, scored 1..7.
ENERGY_CLASSES = "ABCDEFG"
CLASS_SCORES = {letter: i + 1 for i, letter in enumerate(ENERGY_CLASSES)}


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict, key: Column) -> Column:
    """Map lookup that gives null for a null or unknown key."""
    return F.try_element_at(literal_map(mapping), key)


def class_score(letter: Column) -> Column:
    """A..G to 1..7, case-sensitive; anything else null."""
    return lookup(CLASS_SCORES, letter).cast("int")


def is_energy_class(letter: Column) -> Column:
    return letter.isin(*ENERGY_CLASSES)
