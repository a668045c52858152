"""Templates for common license notices.

Words in square brackets are required: they identify the license or distinguish it from similar
ones. A passage must contain all of them to match, regardless of its overall coverage.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's SPDX identifier and one variant of its notice text."""

    license: str
    text: str


_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# The opening words of standard file headers and short license texts.
_HEADERS = {
    "Apache-2.0": """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License
        at""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its
        contributors may be used to [endorse] or promote products derived from this software without
        specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, [provided] that the above copyright notice and this
        permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla] Public License,
        v. [2.0].""",
    "Unlicense": "This is free and [unencumbered] software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "[All rights reserved].",
}

# The titles and versions of the GNU licenses.
_GNU = {
    "GPL-2.0": ("[GNU] General Public License", "2"),
    "GPL-3.0": ("[GNU] General Public License", "3"),
    "LGPL-2.1": ("[GNU Lesser] General Public License", "2.1"),
    "LGPL-3.0": ("[GNU Lesser] General Public License", "3"),
    "AGPL-3.0": ("[GNU Affero] General Public License", "3"),
}

# Creative Commons license codes and their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear after "licensed under" in a one-line notice.
_NAMES = [
    ("Apache-2.0", "the [Apache] License, Version [2].0"),
    ("MIT", "the [MIT] License"),
    ("ISC", "the [ISC] License"),
    ("BSD-2-Clause", "the [BSD 2]-Clause License"),
    ("BSD-3-Clause", "the [BSD 3]-Clause License"),
    ("MPL-2.0", "the [Mozilla] Public License, Version [2].0"),
    ("CC0-1.0", "[CC0] 1.0"),
    *(
        (name, f"the {title}, version [{version}]")
        for name, (title, version) in _GNU.items()
    ),
    *(
        (f"CC-{code}-{version}", wording)
        for code, terms in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for wording in (
            f"[CC {code} {version}]",
            f"a Creative Commons [{terms} {version}]",
        )
    ),
]

TEMPLATES = (
    *(LicenseTemplate(name, text) for name, text in _HEADERS.items()),
    *(LicenseTemplate(name, f"Licensed under {wording}") for name, wording in _NAMES),
    *(
        LicenseTemplate(
            name,
            f"""is free software: you can redistribute it and/or modify it under the terms of the
            {title} as published by the Free Software Foundation, either version [{version}] of the
            License""",
        )
        for name, (title, version) in _GNU.items()
    ),
)
