import pytest

from rimeforge.plans import views
from rimeforge.plans.categories import Category, select_by_category
from rimeforge.settings import configured
from tests.support import get_physical_plan, rows

NATIVE_NAMES = {
    "syllables": ("小韻", "小韻號 母 呼 等數字 重紐 韻 聲 上字 下字"),
    "headwords": ("字頭", "字頭號 小韻號 字頭 解釋"),
    "syllables_full": (
        "小韻全",
        "小韻號 音韻描述 母 呼 等 重紐 韻 聲 清濁 音 組 攝 母號 攝號 等數字 韻號 上字 下字",
    ),
    "headwords_full": (
        "字頭全",
        "字頭號 字頭 音韻描述 母 呼 等 重紐 韻 聲 清濁 音 組 攝 小韻號 母號 攝號 等數字 韻號 上字 下字 解釋",
    ),
}


@pytest.fixture
def stored(golden_release):
    return golden_release.table("syllables"), golden_release.table("headwords")


def test_english_and_native_views_return_same_rows(spark, stored):
    views.register_views(*stored, native_names=True)
    for english_name, (native_name, columns) in NATIVE_NAMES.items():
        native_df = spark.sql(f"SELECT * FROM `{native_name}`")
        assert native_df.columns == columns.split()
        assert rows(native_df) == rows(spark.table(english_name))


def test_user_sql_can_mix_english_and_native_names(stored):
    sql = """SELECT headword, `音韻描述` FROM headwords JOIN `小韻全` ON syllable_id = `小韻號`
              WHERE `組` IS NULL"""
    assert rows(views.run_sql(*stored, sql)) == [("蓮", "來開四先平")]


def test_syllable_view_does_not_shuffle(stored):
    assert "Exchange" not in get_physical_plan(views.syllables_full(stored[0]))


@pytest.mark.parametrize(
    ("category", "headwords"),
    [
        (Category(having={"voicing": ["全濁"]}), "同奇換"),
        (Category(having={"voicing": ["全濁"]}, lacking={"rounding": ["合"]}), "同奇"),
        (Category(having={"rhyme_group": ["山", "曾"], "division_no": [3, 4]}), "蓮拯"),
        (Category(having={"place": ["舌"]}, lacking={"initial_group": ["端"]}), "蓮"),
        (Category(having={"tone": []}), ""),
    ],
)
def test_category_filters_combine_classes_and_features(stored, category, headwords):
    assert (
        "".join(row[1] for row in rows(select_by_category(*stored, category)))
        == headwords
    )


def test_derived_class_filter_is_pushed_down(spark, stored):
    filtered_df = select_by_category(*stored, Category(having={"place": ["脣"]}))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "PushedFilters: [In(initial" in get_physical_plan(filtered_df)


@pytest.mark.parametrize("having", [{"colour": ["red"]}, {"place": ["唇"]}])
def test_rejects_unknown_columns_and_classes(stored, having):
    with pytest.raises(ValueError):
        select_by_category(*stored, Category(having))
