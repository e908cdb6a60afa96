import random

import pytest

from sentiflow.llm import decontamination, quality, simhash

SCHEMA = "doc_id long, text string, lang string, id string, content string"
WORDS = "the of and to a in is that it for was on with as by be this are at from".split()


def prose(seed):
    """Made-up prose with the common words of English in their usual shares."""
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) if chance.random() < .35 else
                    "".join(chance.choices("etaoinshrdlu", k=chance.randrange(3, 9))) for _ in range(150)) + "."


@pytest.fixture(scope="module")
def table(spark):
    """Four rows under one id and three without any; every text is judged by itself."""
    rows = [(5, prose(1)), (5, "too short"), (5, prose(2)), (5, prose(2)), (None, prose(1)), (None, prose(3)), (None, "")]
    return spark.createDataFrame([(*r, "en", None, "c") for r in rows], SCHEMA)


def kept(found, table):
    assert found.columns == table.columns
    return sorted(((r.doc_id or 0, r.text) for r in found.collect()))


def test_quality_judges_rows_not_ids(table):
    assert kept(quality.drop_low_quality(table), table) == sorted(
        [(5, prose(1)), (5, prose(2)), (5, prose(2)), (0, prose(1)), (0, prose(3))])


def test_one_row_of_a_group_stays_whatever_its_id(table):
    assert kept(simhash.drop_near_duplicates(table), table) == sorted(
        [(5, prose(1)), (5, "too short"), (5, prose(2)), (0, prose(3)), (0, "")])


def test_only_rows_with_a_test_item_go(spark, table):
    items = spark.createDataFrame([(1, " ".join(prose(1).split()[20:60]))], "item_id long, text string")
    assert kept(decontamination.drop_contaminated(table, items), table) == sorted(
        [(5, "too short"), (5, prose(2)), (5, prose(2)), (0, prose(3)), (0, "")])
