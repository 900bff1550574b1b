"""Languages on held-out texts, mixed texts, and personal data in made-up texts."""

from marketlake.llm import language_id, personal_data

WORDS = {"en": "the house and with that night through weather", "de": "das haus und mit nicht durch wetter schön", "ru": "дом и ночь погода что через это"}


def sample(spark):
    import random

    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(3, 40))), lang) for i, lang in enumerate(list(WORDS) * 100)]
    return spark.createDataFrame(rows + [(900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string")


def test_languages_of_held_out_and_mixed_texts(spark, with_odd_columns):
    docs = with_odd_columns(sample(spark))
    held_out = language_id.is_held_out(docs.doc_id)
    model = language_id.learn(docs.where(~held_out))
    judged = language_id.identify(docs.where(held_out & docs.lang.isNotNull() & docs.text.isNotNull()), model)
    assert judged.count() > 50 and judged.where("lang != lang_pred").count() <= 1
    english, german = (WORDS["en"] + " ") * 2, (WORDS["de"] + " ") * 3
    odd = spark.createDataFrame([(1, english + german), (2, None), (3, "12 !?"), (4, "дом"), (5, "½ ² ① Ⅷ")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify(odd, model).collect()}
    assert [(s.start, s.lang) for s in found[1].spans] == [(0, "en"), (len(english), "de")] and found[1].lang_pred == "de"
    assert [found[i].lang_pred for i in (2, 3, 4, 5)] == ["und", "und", "ru", "und"]
    untaught = language_id.identify(odd, language_id.learn(docs.where("false")))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_languages_are_learned_from_every_text(spark):
    import random

    rng = random.Random(8)
    rare = [(lang, "".join(rng.choices(letters, k=9))) for lang, letters in (("aa", "bcdfghjk"), ("bb", "lmnpqrst")) for _ in range(20)]
    rows = [(i, f"one two {rare[i][1]}" if i < len(rare) else "one two", rare[i % len(rare)][0]) for i in range(9000)]
    model = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    alone = spark.createDataFrame(rare, "lang string, text string")
    assert language_id.identify(alone, model).where("lang != lang_pred").count() == 0


def test_personal_data_is_learned_from_every_text(spark):
    # Invented numbers.
    docs = spark.range(200).selectExpr("id as doc_id", "concat('call +1 (234) 555-', 1000 + id, ' or see 300.', id, '.1.1') as text")
    # However little the examples weigh together, all of them set the threshold.
    assert personal_data.learn(docs, sample=16)["thresholds"]["phone"] != personal_data.FEW


def test_personal_data_spans(spark, with_odd_columns):
    # Invented numbers and addresses.
    texts = ["Mail a.b@mail.example.com, or 10.20.30.40 now", "4111 1111 1111 1111 and +1 (234) 555-1234", "a@b @ 999.1.1.1 4111111111111112 +12", None, ""]
    filler = [f"call +1 ({i:03d}) 555-{i:04d} or see 300.{i}.1.1" for i in range(200, 400)]
    beside = "call +1 (234) 555-1234 190.137.2.1"
    docs = with_odd_columns(spark.createDataFrame(list(enumerate([*texts, beside, *filler])), "doc_id long, text string"))
    found = {r.doc_id: r for r in personal_data.annotate(docs, personal_data.learn(docs)).collect()}
    kinds = lambda i: [(s.kind, texts[i][s.start:s.end]) for s in found[i].base_spans]
    assert kinds(0) == [("email", "a.b@mail.example.com"), ("ip", "10.20.30.40")]
    assert kinds(1) == [("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 555-1234")]
    assert found[2].spans == found[3].spans == found[4].spans == [] and found[3].redacted is None
    assert found[0].redacted == "Mail [email], or [ip] now"
    assert ("phone", "+1 (234) 555-1234") in [(s.kind, beside[s.start:s.end]) for s in found[5].spans]
    assert personal_data.annotate(docs.where("false"), personal_data.learn(docs.where("false"))).count() == 0


def test_personal_data_of_rare_kinds_is_found_beside_other_numbers(spark):
    # Invented numbers.
    beside = "call +1 (234) 555-1234 190.137.2.1"
    few = spark.createDataFrame([(0, beside), (1, "no number")], "doc_id long, text string")
    many = few.union(spark.range(10, 3000).selectExpr("id", "concat('see 300.', id, '.1.1 or 301.', id, '.2.2')"))
    for docs in few, many:
        found = personal_data.annotate(docs.where("doc_id = 0"), personal_data.learn(docs, sample=1000)).first()
        assert [(s.kind, beside[s.start:s.end]) for s in found.spans] == [("ip", "190.137.2.1"), ("phone", "+1 (234) 555-1234")]


def test_phones_without_plus_are_found_and_tables_hold_no_cards(spark):
    # Invented numbers.
    import random

    rng = random.Random(7)
    number = lambda form: "".join(str(rng.randint(0, 9)) if c == "#" else c for c in form)
    table = lambda: " ".join(number("####") for _ in range(40))
    forms = ["tel 030 #######", "phone (###) ###-####", "call +1 (###) 555-####", "on 20##-01-1# we", "host 10.1#.2#.1## and"]
    texts = ["tel 030 1234567", "or (555) 123-4567 now", *(table() for _ in range(100)), *(number(f) for f in forms * 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in personal_data.annotate(docs, personal_data.learn(docs)).collect()}
    assert found[0] == [("phone", "030 1234567")] and found[1] == [("phone", "(555) 123-4567")]
    assert sum(any(personal_data.accepts("card", texts[i][s:s + 19]) for s in range(0, 181, 5)) for i in range(2, 102)) > 90
    assert sum(len(found[i]) for i in range(2, 102)) <= 5
    assert all(len(found[i]) == (0 if texts[i].startswith("on") else 1) for i in range(102, len(texts)))
