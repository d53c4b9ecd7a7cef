"""Landing of nested XML records from small invented documents, broken ones and repeated runs included."""

from __future__ import annotations

from slumpline.sources import nested_xml as NX

ITEM = """<ItemRet><RecordID>{record}</RecordID><ID>{id}</ID><Code>  {code} </Code><Description/><UOM><PurchaseUnit>TON</PurchaseUnit></UOM>
<Mix><Slump>4 in</Slump></Mix><Locations>{locations}</Locations></ItemRet>"""
LOCATION = """<Location><LocationID>{id}</LocationID><LocationCode>0{id}</LocationCode><Cost><StandardCost>{cost}</StandardCost></Cost>
<Pricings><Pricing><Price>1.5</Price></Pricing><Pricing/><Pricing><Price>3</Price></Pricing><Pricing><Price>4</Price></Pricing></Pricings>{design}</Location>"""
PART = "<Material><Sort>{n}</Sort><Code>C{n}</Code><Quantity>{n}.5</Quantity></Material>"


def _write(folder, tenant: str, name: str, text: str) -> None:
    path = folder / f"tenant={tenant}"
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text(text, encoding="utf-8")


def _item(record: int, id: int, costs: dict[int, float], parts: int = 0) -> str:
    design = f"<MixDesign>{''.join(PART.format(n=n) for n in range(parts))}</MixDesign>" if parts else ""
    return ITEM.format(record=record, id=id, code=f"M{id}", locations="".join(LOCATION.format(id=i, cost=c, design=design) for i, c in costs.items()))


def test_materials_land_once_per_item_and_location(spark, tmp_path):
    docs, landing = tmp_path / "material", str(tmp_path / "landed")
    _write(docs, "a", "1.xml", f"<X>{_item(2, 7, {1: 20, 2: 21})}{_item(1, 7, {1: 10})}{_item(3, 8, {})}</X>")
    _write(docs, "b", "1.xml", f"<X>{_item(4, 7, {1: 30, 2: 31})}</X>")
    NX.land_documents(spark, {"material": str(docs)}, landing)
    rows = NX.landed_records(spark, landing).collect()
    assert sorted((r.tenant, r.id, r.location_id, r.cost) for r in rows) == [("a", 7, 1, 10.0), ("a", 7, 2, 21.0), ("b", 7, 1, 30.0), ("b", 7, 2, 31.0)]
    assert {(r.doc_kind, r.code, r.description, r.location_code[0], r.purchase_unit, r.slump, r.price1, r.price2, r.price3, r.sort) for r in rows} == {
        ("material", "M7", None, "0", "TON", "4 in", 1.5, None, 3.0, None)
    }
    _write(docs, "b", "2.xml", f"<X>{_item(5, 7, {2: 99, 3: 32})}</X>")
    NX.land_documents(spark, {"material": str(docs)}, landing)
    again = NX.landed_records(spark, landing).collect()
    assert len(again) == 5 and [r.cost for r in again if r.location_id == 3] == [32.0]


def test_mixes_give_a_row_for_each_constituent(spark, tmp_path):
    _write(tmp_path / "mix", "a", "1.xml", f"<X>{_item(1, 5, {1: 1, 2: 2}, parts=3)}{_item(2, 5, {1: 1}, parts=1)}{_item(3, 6, {1: 1})}</X>")
    for _ in range(2):
        NX.land_documents(spark, {"mix": str(tmp_path / "mix")}, str(tmp_path / "landed"))
        rows = NX.landed_records(spark, str(tmp_path / "landed")).collect()
        assert sorted((r.id, r.location_id, r.sort, r.material_code, r.quantity) for r in rows) == sorted(
            [(5, i, n, f"C{n}", n + 0.5) for i in (1, 2) for n in range(3)] + [(5, 1, 0, "C0", 0.5)]
        )


def test_broken_records_are_set_aside_with_document_and_text(spark, tmp_path):
    docs, landing = tmp_path / "plant", str(tmp_path / "landed")
    _write(docs, "a", "cut.xml", "<X><PlantRet><ID>1</ID><Code>01</Code><MaxBatchSize>8</MaxBatchSize></PlantRet><PlantRet><ID>2</ID><Co")
    _write(docs, "a", "odd.xml", "<X><PlantRet><ID>no number</ID></PlantRet><PlantRet><ID>3</ID><Code>03</Code></PlantRet></X>")
    for _ in range(2):
        NX.land_documents(spark, {"plant": str(docs)}, landing)
        rows = NX.landed_records(spark, landing).collect()
        assert sorted((r.id, r.code, r.max_batch_size) for r in rows) == [(1, "01", 8.0), (3, "03", None)]
        broken = {(r.tenant, r.doc_kind, r.document): r.text for r in NX.landed(spark, landing, "broken").collect()}
        assert set(broken) == {("a", "plant", "cut.xml"), ("a", "plant", "odd.xml")}
        assert broken["a", "plant", "cut.xml"].endswith("<Co") and "no number" in broken["a", "plant", "odd.xml"]


def test_dictionaries_land_once(spark, tmp_path):
    paths = {}
    for kind, element, name in (("location", "LocationRet", "Code"), ("category", "ItemCategoryRet", "Code"), ("item_type", "ItemTypeRet", "Name")):
        records = "".join(f"<{element}><{name}>{code}</{name}></{element}>" for code in ("AGG", "01"))
        _write(tmp_path / kind, "a", "1.xml", f"<X>{records}</X>")
        paths[kind] = str(tmp_path / kind)
    for _ in range(2):
        NX.land_documents(spark, {k: p for k, p in paths.items() if k != "location"}, str(tmp_path / "landed"))
        rows = NX.landed_records(spark, str(tmp_path / "landed")).collect()
        assert sorted((r.doc_kind, r.code) for r in rows) == [("category", "01"), ("category", "AGG"), ("item_type", "01"), ("item_type", "AGG")]
