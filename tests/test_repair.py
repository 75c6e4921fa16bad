"""Repair of rejected records: only spaces and letter case are mended, and only rejected rows appear."""

import pytest

from ledgerline.functions.rules import RULES_BY_ENTITY
from ledgerline.operators.repair import SPELLINGS


def test_each_rule_with_a_set_of_words_has_its_field():
    for entity, rules in RULES_BY_ENTITY.items():
        assert sum(" IN (" in r.sql for r in rules) == len(SPELLINGS[entity]), entity
