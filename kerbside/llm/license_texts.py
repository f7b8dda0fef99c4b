"""Public licence notices to look for: licence identifier to its usual wordings."""

from itertools import product

# Words of one-line notices that do not tell which licence is meant; all others must be there.
COMMON_WORDS = frozenset("a generic international is license licensed of released the this under unported version work".split())

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""

_FULL_TEXTS = {
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice shall be included in all copies or substantial portions of the Software.""",
    ),
    "Apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    "BSD-3-Clause": (f"{_BSD} Neither the name of",),
    "BSD-2-Clause": (f"{_BSD} THIS SOFTWARE IS PROVIDED BY",),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies.""",
    ),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
}

# Names by which one line refers to a licence.
_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "Apache-1.1": ["the Apache License, Version 1.1"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "ISC": ["the ISC License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "BSL-1.0": ["the Boost Software License, version 1.0"],
    "Zlib": ["the zlib License"],
}


def _gnu() -> dict[str, tuple[str, ...]]:
    texts = {}
    for short, kind, versions in (
        ("GPL", "", "1 2 3"), ("LGPL", "Lesser ", "2.1 3"), ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3")
    ):
        for version in versions.split():
            name = f"GNU {kind}General Public License"
            key = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            _NAMES[key] = [f"the {name}, version {version}", f"the {name} v{version}", f"the GNU {short}v{version}", f"the {short} {version}"]
            texts[key] = (
                f"""This program is free software: you can redistribute it and/or modify it under the terms of the
                {name} as published by the Free Software Foundation, either version {version} of the License, or
                (at your option) any later version.""",
            )
    return texts


def _creative_commons() -> dict[str, tuple[str, ...]]:
    spellings = {
        "BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"],
        "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
    }
    texts = {"CC0-1.0": ("Licensed under CC0 1.0", "Released under CC0 1.0", "CC0 1.0 Universal")}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            scope = {"3.0": "Unported", "4.0": "International"}.get(version, "Generic")
            short = f"CC {kind} {version}"
            texts[f"CC-{kind}-{version}"] = (
                short, *(f"{lead} under {short}" for lead in ("Licensed", "Released", "This work is licensed")),
                *(
                    f"{lead} under a Creative Commons {' '.join(words)} {version} {scope} License"
                    for words in product(*(spellings[part] for part in kind.split("-")))
                    for lead in ("Licensed", "This work is licensed")
                ),
            )
    return texts


def _all_texts() -> dict[str, tuple[str, ...]]:
    texts = _FULL_TEXTS | _gnu() | _creative_commons()
    for key, names in _NAMES.items():
        lines = (f"{lead} under {name}." for name in names for lead in ("Released", "Licensed", "This work is licensed"))
        texts[key] = (*lines, *texts.get(key, ()))
    return texts


LICENSE_TEXTS = _all_texts()
