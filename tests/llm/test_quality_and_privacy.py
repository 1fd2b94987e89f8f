import re
from collections import Counter

from reelytics.llm import quality_cascade, surrogates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            repeated.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_and_verdicts(spark, documents):
    good = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}rd" for i in range(60))
    texts = {1: good, 2: None, 3: "", 4: "same words " * 30, 5: good + "\n" + good, 6: "a b c d e f g h",
             7: " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}rd###" for i in range(60)), 8: "é x\ty\x0bz \r\n\r\n",
             9: good + "\nline\nline\n \n \nline"}
    got = {r.doc_id: r for r in quality_cascade.judged(documents([*texts.items()])).collect()}
    for i, text in texts.items():
        assert tuple(got[i])[1:6] == counts(text), i
    assert [i for i, r in got.items() if r.kept] == [1, 9] and got[7].rejected_by == "symbols"
    assert got[5].base_failed and not got[7].base_failed
    assert quality_cascade.judged(documents([])).count() == 0


def test_different_words_are_counted_across_all_white_space(spark, documents):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}rd" for i in range(100)]
    docs = documents([*enumerate(space.join(words) for space in " \t\n\x0b\f\r"), (9, "one two three\nfour " * 3 + "\n".join(["same"] * 80))])
    got = {r.doc_id: r.kept for r in quality_cascade.judged(docs).collect()}
    assert got == {**dict.fromkeys(range(6), True), 9: False}


def test_the_order_of_rules_never_changes_the_verdict(spark, documents):
    rules = {"a": "text like '%a%'", "b": "text like '%b%'"}
    docs = documents([(1, "ab"), (2, "b"), (3, "c")])
    for order in (["a", "b"], ["b", "a"]):
        rejected = docs.select(quality_cascade.first_rejection(rules, order).alias("r")).collect()
        assert [r.r is None for r in rejected] == [False, False, True]


def test_surrogates_keep_kind_distinctness_and_coreference(spark, documents):
    # made-up personal data
    text = ("Mrs. Maria Keller (maria.k@mail.example.com, +1 (212) 555-0134, 10.20.30.40) paid with 4111 1111 1111 "
            "1111. Keller's password=Tr0ub4dor left on 2024-05-06, version 1.2.3.")
    docs = documents([(1, text), (2, "Keller again? No: maria.k@mail.example.com"), (3, None), (4, ""), (5, "plain")])
    got = {r.doc_id: r for r in surrogates.with_surrogates(docs, "key").collect()}
    new = got[1].text
    for private in ("Maria", "Keller", "maria.k", "555-0134", "10.20.30.40", "4111 1111", "Tr0ub4dor"):
        assert private not in new
    name = re.match(r"Mrs\. (\w+) (\w+) \((\S+@\S+\.com), \+1 \(\d{3}\) \d{3}-\d{4}, [\d.]+\)", new)
    assert name[1] in surrogates.FEMALE and f"{name[2]}'s password=" in new and name[3] in got[2].text
    assert "2024-05-06, version 1.2.3." in new
    assert got[3].text is None and got[4].text == "" and got[5].text == "plain" and got[5].n_entities == 0


def test_numbers_keep_their_issuer_and_checksum_in_every_spelling():
    made = surrogates.Surrogates("key")
    # test numbers published by card and bank associations
    card, account = "4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00"
    new = made.value("card", card)
    assert new != card and new[0] == "4" and int(new[-1]) == surrogates.card_digit(new.replace(" ", "")[:-1])
    assert made.value("card", card.replace(" ", "-")) == new.replace(" ", "-")
    assert surrogates.card_digit("411111111111111") == 1 and surrogates.card_digit("37828224631000") == 5
    new = made.value("iban", account)
    assert new != account and new[:2] == "DE" and surrogates.account_check(new.replace(" ", "")) == 1
    assert made.value("iban", account.replace(" ", "")) == new.replace(" ", "")
    assert surrogates.account_check(made.value("iban", "DE88370400440532013000")) != 1
    assert made.value("email", "Ann.Lee@example.com").lower() == made.value("email", "ann.lee@example.com")
    assert len({made.value("card", f"41111111{i:08d}") for i in range(3000)}) == 3000


def test_national_phone_numbers_are_replaced():
    made = surrogates.Surrogates("key")
    # made-up phone numbers
    for number in ("06 12 34 56 78", "06.12.34.56.78", "0612345678", "0171 2345678", "030/12345678", "0049 171 2345678",
                   "020 7946 0958", "(020) 7946 0958", "555 123 4567", "612 34 56 78", "91 123 45 67", "612 345 678"):
        new, count = made(f"Ring {number}, please")
        assert count == 1 and number not in new, number
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Ring {number}, please")
    assert "612345678" not in made("Teléfono: 612345678")[0] and "555-0134" not in made("phone 555-0134")[0]
    for other in ("on 01.02.2024 at 10 30", "ISSN 0378-5955", "ISBN 0306406152", "756 000 000 euros", "call 2024-05-06"):
        assert made(other) == (other, 0)


def test_people_are_found_by_context():
    made = surrogates.Surrogates("key")
    # made-up people
    for text, names in (("My name is Priya Raman.", "Priya Raman"), ("Ich heiße Tjark Brodersen.", "Tjark Brodersen"),
                        ("Je m'appelle Maëlys Quéré.", "Maëlys Quéré"), ("Me llamo Iker Zubiri.", "Iker Zubiri"),
                        ("Dear Priya, thanks", "Priya"), ("Then Priya Raman said no.", "Priya Raman"),
                        ("„Nein“, sagte Tjark Brodersen.", "Tjark Brodersen"), ("his wife Oona left", "Oona"),
                        ("Herr von Ribbeck", "Ribbeck"), ("Prof. Dr. Brodersen", "Brodersen"), ("Mr O'Brannagh", "Brannagh")):
        new, count = made(text)
        assert count and not any(n in new for n in names.split()), (text, new)
    for other in ("Dear Customer, thanks", "Liebe Kollegen, danke", "The White House said no.", "Call me by Friday"):
        assert made(other) == (other, 0)


def test_letters_of_every_script_are_exchanged():
    made = surrogates.Surrogates("key")
    for name in ("王伟", "محمد", "Żółć", "Ђорђе", "राहुल", "김철수", "דוד"):  # made-up people
        new, count = made("Dr " + name)
        assert count == 1 and not set(filter(str.isalpha, name)) <= set(new), new
        assert len(new) == len("Dr " + name) and [c.isupper() for c in new[3:]] == [c.isupper() for c in name]
    names = [chr(a) + chr(b) for a in range(0x4E00, 0x4E28) for b in range(0x4E00, 0x4E28)]
    assert len({made.name(n) for n in names}) == len(names)


def test_surrogates_never_collide():
    made = surrogates.Surrogates("key")
    for kind, values in (("phone", [f"555-{i:04d}" for i in range(3000)]),
                         ("ip", [f"10.0.{i >> 8}.{i & 255}" for i in range(3000)])):
        assert len({made.value(kind, v) for v in values}) == len(values)
    names = surrogates.FEMALE + surrogates.MALE + [a + b + "x" for a in "BCDFG" for b in "aeiou"]
    assert len({made.name(n) for n in names}) == len(names)


def test_no_value_stays_and_none_collide():
    # made-up values
    letters = "abcdefghijklmnopqrstuvwxyz"
    replace = surrogates.Surrogates("any key")
    names = [a.upper() + b for a in letters for b in letters]
    changed = [replace.name(n) for n in names]
    assert not [n for n, new in zip(names, changed) if n == new] and len(set(changed)) == len(names)
    for kind, values in {"ip": [f"10.0.{i // 256}.{i % 256}" for i in range(3000)], "ssn": [f"000-00-{i:04d}" for i in range(3000)],
                         "email": [f"{a}{b}@x.io" for a in letters for b in letters]}.items():
        made = [replace.value(kind, v) for v in values]
        assert len(set(made)) == len(values) and not [v for v, new in zip(values, made) if v == new], kind
    text = "Dear Mr Ma, hello. Ask Priya Raman about it."
    for key in ("surrogates", "another", "third"):
        new, count = surrogates.Surrogates(key)(text)
        assert count == 3 and "Ma" not in new and "Priya" not in new and "Raman" not in new


def test_without_a_key_every_run_has_its_own(monkeypatch):
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    assert surrogates.surrogate_key() != surrogates.surrogate_key()
    monkeypatch.setenv("SURROGATE_KEY", "own")
    assert surrogates.surrogate_key() == "own"
