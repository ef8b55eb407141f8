"""The published catalogue: against SQL, on small category trees, and replaced as a whole."""

import pytest

from souk.operators.shop import category_names, image_urls
from souk.plans import shop
from souk.sources.sinks import current_table, replace_table
from tests.oracle import normalise, spark_rows, sql_rows, table_frame


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_catalogue_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    got = spark_rows(shop.publish_catalog(spark, root))
    assert normalise(got) == normalise(sql_rows(root, shop.PUBLISH_CATALOG_SQL))
    assert normalise(spark_rows(current_table(spark, shop.catalogue_folder(spark, root)))) == normalise(got)


def test_category_names_from_the_top(spark):
    categories = table_frame(spark, "categories", [
        dict(category_id=i, name=n, parent_id=p) for i, n, p in [
            (9, "home", None), (3, "lamps", 9), (5, "desk lamps", 3), (7, "lost", 99),
            (1, "a", 2), (2, "b", 1), (4, "under a cycle", 1), (6, "itself", 6)]])
    assert {r.category_id: r.category_names for r in category_names(categories).collect()} == {
        9: ["home"], 3: ["home", "lamps"], 5: ["home", "lamps", "desk lamps"], 7: ["lost"]}


def test_primary_pictures_come_first_and_equal_ones_stay(spark):
    images = table_frame(spark, "product_images", [
        dict(image_id=i, product_id=1, url=u, is_primary=p) for i, u, p in [
            (4, "b", None), (2, "c", False), (9, "a", True), (3, "c", False), (8, "z", True)]])
    assert image_urls(images).first().image_urls == ["z", "a", "c", "c", "b"]


def test_a_new_version_replaces_the_old_one_when_it_is_whole(spark, scratch):
    old = replace_table(spark.range(3), scratch)
    with pytest.raises(Exception):
        replace_table(spark.range(5).selectExpr("assert_true(id < 4)", "id"), scratch)
    assert current_table(spark, scratch).count() == 3
    replace_table(spark.range(7), scratch)
    assert (current_table(spark, scratch).count(), old.count()) == (7, 3)
