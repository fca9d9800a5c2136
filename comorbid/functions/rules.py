"""The AHRQ Elixhauser comorbidity rule set, version 3.7, for ICD-9-CM diagnosis codes.

The rules are plain data: 41 diagnosis flags, each a list of code arms, and 30 output
indicators, each built from one or more flags.  ``comorbid.functions.classify`` compiles
them into built-in Spark column expressions; nothing here touches Spark.

An arm is written in one of three forms:

* ``428.0..428.9``  an inclusive range, compared as strings by code point;
* ``{333.71 333.72}`` a list of codes;
* ``398.91``        a single code.

Numeric codes carry their dot, V codes do not (``V4511``), exactly as the published
rules write them.  Matching is case- and space-sensitive.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 41 diagnosis flags of the AHRQ Elixhauser v3.7 ICD-9 rules, in output order:
# flag name and its code arms separated by ", ".
FLAG_RULES: tuple[tuple[str, str], ...] = (
    ("chf", "398.91, 428.0..428.9"),
    ("arythm",
     "426.10, 426.11, 426.13, 426.2..426.53, 426.6..426.89, 427.0, 427.2, 427.31, 427.60, "
     "427.9, 785.0, V450..V4509, V533..V5339"),
    ("valve",
     "093.20..093.24, 394.0..397.1, 397.9, 424.0..424.99, 746.3..746.6, V422, V433"),
    ("pulmcirc", "415.11..415.19, 416.0..416.9, 417.9"),
    ("perivasc",
     "440.0..440.9, 441.00..441.9, 442.0..442.9, 443.1..443.9, 444.21..444.22, 447.1, 449, "
     "557.1, 557.9, V434"),
    ("htn", "401.1, 401.9, 642.00..642.04"),
    ("htncx", "401.0, 437.2"),
    ("htnpreg", "642.20..642.24"),
    ("htnwochf",
     "402.00, 402.10, 402.90, 405.09, 405.19, 405.99"),
    ("htnwchf", "402.01, 402.11, 402.91"),
    ("hrenworf",
     "403.00, 403.10, 403.90, 405.01, 405.11, 405.91, 642.10..642.14"),
    ("hrenwrf", "403.01, 403.11, 403.91"),
    ("hhrwohrf",
     "404.00, 404.10, 404.90"),
    ("hhrwchf",
     "404.01, 404.11, 404.91"),
    ("hhrwrf",
     "404.02, 404.12, 404.92"),
    ("hhrwhrf",
     "404.03, 404.13, 404.93"),
    ("ohtnpreg", "642.70..642.74, 642.90..642.94"),
    ("para", "342.0..344.9, 438.20..438.53, 780.72"),
    ("neuro",
     "330.0..331.9, 332.0, 333.4, 333.5, 333.7, {333.71 333.72 333.79 333.85 333.94}, "
     "334.0..335.9, 338.0, 340, 341.1..341.9, 345.00..345.11, 345.2..345.3, 345.40..345.91, "
     "347.00..347.01, 347.10..347.11, 348.3, 649.40..649.44, 768.7, 768.70..768.73, 780.3, "
     "780.31, 780.32, 780.33, 780.39, 780.97, 784.3"),
    ("chrnlung",
     "490..492.8, 493.00..493.92, 494..494.1, 495.0..505, 506.4"),
    ("dm",
     "250.00..250.33, 648.00..648.04, 249.00..249.31"),
    ("dmcx", "250.40..250.93, 775.1, 249.40..249.91"),
    ("hypothy", "243..244.2, 244.8, 244.9"),
    ("renlfail",
     "585, 585.3, 585.4, 585.5, 585.6, 585.9, 586, V420, V451, V560..V5632, V568, "
     "V4511..V4512"),
    ("liver",
     "070.22, 070.23, 070.32, 070.33, 070.44, 070.54, 456.0, 456.1, 456.20, 456.21, 571.0, "
     "571.2, 571.3, 571.40..571.49, 571.5, 571.6, 571.8, 571.9, 572.3, 572.8, 573.5, V427"),
    ("ulcer",
     "531.41, 531.51, 531.61, 531.70, 531.71, 531.91, 532.41, 532.51, 532.61, 532.70, 532.71, "
     "532.91, 533.41, 533.51, 533.61, 533.70, 533.71, 533.91, 534.41, 534.51, 534.61, 534.70, "
     "534.71, 534.91"),
    ("aids", "042..044.9"),
    ("lymph",
     "200.00..202.38, 202.50..203.01, 238.6, 273.3, 203.02..203.82"),
    ("mets", "196.0..199.1, 209.70..209.75, 209.79, 789.51"),
    ("tumor",
     "140.0..172.9, 174.0..175.9, 179..195.8, 209.00..209.24, 209.25..209.3, 209.30..209.36, "
     "258.01..258.03"),
    ("arth",
     "701.0, 710.0..710.9, 714.0..714.9, 720.0..720.9, 725"),
    ("coag",
     "286.0..286.9, 287.1, 287.3..287.5, 649.30..649.34, 289.84"),
    ("obese",
     "278.0, 278.00, 278.01, 278.03, 649.10..649.14, V8530..V8539, V854, V8541..V8545, "
     "V8554, 793.91"),
    ("wghtloss", "260..263.9, 783.21..783.22"),
    ("lytes", "276.0..276.9"),
    ("bldloss", "280.0, 648.20..648.24"),
    ("anemdef", "280.1..281.9, 285.21..285.29, 285.9"),
    ("alcohol",
     "291.0..291.3, 291.5, 291.8, 291.81, 291.82, 291.89, 291.9, 303.00..303.93, "
     "305.00..305.03"),
    ("drug",
     "292.0, 292.82..292.89, 292.9, 304.00..304.93, 305.20..305.93, 648.30..648.34"),
    ("psych", "295.00..298.9, 299.10, 299.11"),
    ("depress", "300.4, 301.12, 309.0, 309.1, 311"),
)

# The 30 output indicators, in output order: column name, the flags any one of which sets
# it, and the more severe flag that clears it (the diabetes and cancer hierarchies).
INDICATOR_RULES: tuple[tuple[str, tuple[str, ...], str | None], ...] = (
    ("congestive_heart_failure", ("chf", "htnwchf", "hhrwchf", "hhrwhrf"), None),
    ("cardiac_arrhythmias", ("arythm",), None),
    ("valvular_disease", ("valve",), None),
    ("pulmonary_circulation", ("pulmcirc",), None),
    ("peripheral_vascular", ("perivasc",), None),
    ("hypertension", ("htn", "htncx", "htnpreg", "htnwochf", "htnwchf", "hrenworf", "hrenwrf",
                      "hhrwohrf", "hhrwchf", "hhrwrf", "hhrwhrf", "ohtnpreg"), None),
    ("paralysis", ("para",), None),
    ("other_neurological", ("neuro",), None),
    ("chronic_pulmonary", ("chrnlung",), None),
    ("diabetes_uncomplicated", ("dm",), "dmcx"),
    ("diabetes_complicated", ("dmcx",), None),
    ("hypothyroidism", ("hypothy",), None),
    ("renal_failure", ("renlfail", "hrenwrf", "hhrwrf", "hhrwhrf"), None),
    ("liver_disease", ("liver",), None),
    ("peptic_ulcer", ("ulcer",), None),
    ("aids", ("aids",), None),
    ("lymphoma", ("lymph",), None),
    ("metastatic_cancer", ("mets",), None),
    ("solid_tumor", ("tumor",), "mets"),
    ("rheumatoid_arthritis", ("arth",), None),
    ("coagulopathy", ("coag",), None),
    ("obesity", ("obese",), None),
    ("weight_loss", ("wghtloss",), None),
    ("fluid_electrolyte", ("lytes",), None),
    ("blood_loss_anemia", ("bldloss",), None),
    ("deficiency_anemias", ("anemdef",), None),
    ("alcohol_abuse", ("alcohol",), None),
    ("drug_abuse", ("drug",), None),
    ("psychoses", ("psych",), None),
    ("depression", ("depress",), None),
)


@dataclass(frozen=True)
class Arm:
    """One arm of a flag: a single code, an inclusive code range or a code list."""

    flag: str
    text: str
    kind: str  # "code", "range" or "list"
    values: tuple[str, ...]

    def matches(self, code: str | None) -> bool:
        """Plain-Python match, used to check the compiled Spark expressions."""
        if code is None:
            return False
        if self.kind == "range":
            return self.values[0] <= code <= self.values[1]
        return code in self.values


def parse_arm(flag: str, text: str) -> Arm:
    if text.startswith("{") and text.endswith("}"):
        return Arm(flag, text, "list", tuple(text[1:-1].split()))
    if ".." in text:
        lo, hi = text.split("..")
        return Arm(flag, text, "range", (lo, hi))
    return Arm(flag, text, "code", (text,))


FLAGS: tuple[str, ...] = tuple(name for name, _ in FLAG_RULES)
ARMS: tuple[Arm, ...] = tuple(
    parse_arm(name, text) for name, codes in FLAG_RULES for text in codes.split(", ")
)
ARMS_BY_FLAG: dict[str, tuple[Arm, ...]] = {
    name: tuple(a for a in ARMS if a.flag == name) for name in FLAGS
}
INDICATORS: tuple[str, ...] = tuple(name for name, _, _ in INDICATOR_RULES)

# Bit position of each flag in the packed flag mask (a bigint; 41 flags fit in 63 bits).
FLAG_BIT: dict[str, int] = {name: 1 << i for i, name in enumerate(FLAGS)}


def flags_bits(flags) -> int:
    """Bit mask with the bits of the given flags set."""
    bits = 0
    for f in flags:
        bits |= FLAG_BIT[f]
    return bits


def flags_of_code(code: str | None) -> list[str]:
    """Plain-Python classification of one normalised code (for tests and small lookups)."""
    return [f for f in FLAGS if any(a.matches(code) for a in ARMS_BY_FLAG[f])]
