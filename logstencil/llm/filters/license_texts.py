"""Default reference texts for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseText:
    """A reference text, its license label, and the minimum word-level similarity for a match."""

    label: str
    text: str
    min_score: float = 1.0


# Short phrases that identify a license family.
BASE_PHRASES = (
    LicenseText("cc-by", "CC BY"),
    LicenseText("gpl", "General Public License"),
    LicenseText("reserved", "All rights reserved"),
)

# Specific license names. They can differ by a single word, so they must match exactly.
LICENSE_NAMES = (
    LicenseText("agpl", "Affero General Public License"),
    LicenseText("apache-2.0", "Apache License, Version 2.0"),
    LicenseText("cc-by", "Creative Commons Attribution"),
    LicenseText("cc-by-nc", "CC BY-NC"),
    LicenseText("cc-by-nd", "CC BY-ND"),
    LicenseText("cc-by-sa", "CC BY-SA"),
    LicenseText("cc0", "CC0 1.0 Universal"),
    LicenseText("gpl-2.0", "GNU General Public License, version 2"),
    LicenseText("gpl-3.0", "GNU General Public License, version 3"),
    LicenseText("lgpl", "Lesser General Public License"),
    LicenseText("mit", "The MIT License"),
    LicenseText("mpl-2.0", "Mozilla Public License, Version 2.0"),
)

# Opening sentences of standard notices. They are often slightly reworded, so matching is fuzzy.
NOTICES = tuple(
    LicenseText(label, text, min_score=0.8)
    for label, text in {
        "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may
            not use this file except in compliance with the License.""",
        "bsd": """Redistribution and use in source and binary forms, with or without modification,
            are permitted provided that the following conditions are met:""",
        "gpl": """This program is free software: you can redistribute it and/or modify it under the
            terms of the GNU General Public License as published by the Free Software Foundation""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose
            with or without fee is hereby granted""",
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of
            this software and associated documentation files (the "Software"), to deal in the
            Software without restriction""",
        "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
            v. 2.0.""",
        "unlicense": "This is free and unencumbered software released into the public domain.",
    }.items()
)

LICENSE_TEXTS = (*BASE_PHRASES, *LICENSE_NAMES, *NOTICES)
