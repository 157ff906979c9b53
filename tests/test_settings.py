import pytest

from lakeshift.errors import InvalidSettingsError
from lakeshift.settings import PartitionLimits, TableSelection, Settings, Strategy
from lakeshift.vocabulary import TableKind

VALID_OPTIONS = {"target_namespace": "hdfs://new"}


def test_from_dict_parses_nested_options():
    options = {
        "strategy": "HYBRID",
        "selection": {"kinds": ["ACID"]},
        "limits": {"export": 0},
    }
    settings = Settings.from_dict(
        VALID_OPTIONS | options | {"iceberg_properties": {"a": "b"}}
    )
    assert settings.strategy is Strategy.HYBRID
    assert settings.selection == TableSelection(kinds=(TableKind.ACID,))
    assert settings.limits == PartitionLimits(export=0)
    assert not settings.execute


def test_from_dict_merges_overrides_into_base_settings():
    base = Settings(
        strategy=Strategy.LINKED, selection=TableSelection(kinds=(TableKind.ACID,))
    )
    settings = Settings.from_dict({"selection": {"databases": ["db"]}}, base)
    assert settings.strategy is Strategy.LINKED
    assert settings.selection == TableSelection(
        databases=("db",), kinds=(TableKind.ACID,)
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"target_namespace": None}, "needs a target_namespace"),
        ({"target_namespace": "newlake"}, "scheme://authority"),
        ({"target_namespace": "hdfs://new/"}, "closing slash"),
        ({"strategy": "DUMP", "execute": True}, "execute doesn't apply"),
        ({"strategy": "STORAGE_MIGRATION", "sync": True}, "sync doesn't apply"),
        ({"strategy": "STORAGE_MIGRATION", "to_iceberg": True}, "REWRITE"),
        ({"downgrade_acid": True}, "downgrade_acid doesn't apply"),
        ({"legacy_target": True}, "to a legacy one"),
        ({"database_rename": "x"}, "exactly one"),
        (
            {"strategy": "SQL", "selection": {"kinds": ["VIEW"]}},
            "takes some of the kinds",
        ),
        ({"warehouse": {"external_dir": "/a/", "managed_dir": "/a"}}, "must differ"),
        ({"iceberg_version": 7}, "1 or 2"),
        ({"run_time": "yesterday"}, "run_time must read"),
        ({"sink": True}, "unknown options: sink"),
        ({"strategy": "FAST"}, "no valid value for strategy"),
        ({"execute": "false"}, "no valid value for execute"),
        ({"selection": {"databases": "db"}}, "no valid value for databases"),
    ],
)
def test_from_dict_rejects_conflicting_or_invalid_options(options, message):
    with pytest.raises(InvalidSettingsError, match=message):
        Settings.from_dict(VALID_OPTIONS | options)
