import pytest

from larder.operators import star_schema as star
from larder.plans.star_schema import BUILD_STAR_SCHEMA_SQL, build_star_schema
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_members_match_reference_sql_and_links_are_whole(spark, request, tmp_path, which):
    folder, path = request.getfixturevalue(which), f"{tmp_path}/star"
    assert_same(build_star_schema(spark, folder, path), duck(folder, BUILD_STAR_SCHEMA_SQL))
    facts, members, links = (spark.read.parquet(f"{path}/{name}") for name in ("facts", "members", "links"))
    codes = duck(folder, "SELECT DISTINCT code FROM product_dump WHERE code IS NOT NULL ORDER BY code").code.tolist()
    assert [(r.product_key, r.code) for r in facts.orderBy("product_key").collect()] == list(enumerate(codes, 1))
    counted = {(r.dimension, r.member_key): r["count"] for r in links.groupBy("dimension", "member_key").count().collect()}
    assert counted == {(r.dimension, r.member_key): r.product_count for r in members.collect()}
    # Products and tags found through the links are those of the export.
    got = facts.join(links, "product_key").join(members, ["dimension", "member_key"]).where("dimension = 'countries'").select("code", "tag")
    assert_same(got, duck(folder, "SELECT DISTINCT code, tag FROM (SELECT code, unnest(countries_tags) AS tag FROM product_dump) WHERE tag IS NOT NULL AND code IS NOT NULL"))
    parts = spark.read.parquet(f"{path}/packaging_components").select("material", "shape", "number_of_units", "recycling")
    assert_same(parts, duck(folder, "SELECT DISTINCT p.material, p.shape, p.number_of_units, p.recycling FROM "
                                    "(SELECT unnest(packagings) AS p FROM product_dump WHERE code IS NOT NULL) WHERE p IS NOT NULL"))


def test_open_links_are_found(spark):
    facts = spark.createDataFrame([(1, "a")], "product_key bigint, code string")
    members = spark.createDataFrame([("d", 1, "t")], "dimension string, member_key bigint, tag string")
    tags = spark.createDataFrame([("a", "d", "t"), ("b", "d", "t"), ("a", "d", "u")], "code string, dimension string, tag string")
    links = star.product_links(tags, facts, members)
    assert sorted(map(str, star.open_links(links, facts, members).collect())) == [
        "Row(dimension='d', product_key=1, member_key=None)", "Row(dimension='d', product_key=None, member_key=1)"]
