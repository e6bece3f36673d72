"""License name and notice templates used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text with its license ``label`` and similarity threshold; 1 requires an exact match."""

    label: str
    text: str
    min_similarity: float = 1.0


# Names of the three most common licenses.
BASE_PHRASES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Additional license names, plus the standard phrase indicating that no license is granted.
MORE_PHRASES = (
    Template("agpl", "Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("lgpl", "Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

# The grant clause or standard file header of each license, as published.
_NOTICE_TEXTS = {
    "agpl-3.0": _GNU_NOTICE.format(kind="Affero General", version="3"),
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "bsd-2-clause": f"{_BSD_CONDITIONS} This software is provided by the copyright holders and contributors",
    "bsd-3-clause": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "gpl-2.0": _GNU_NOTICE.format(kind="General", version="2"),
    "gpl-3.0": _GNU_NOTICE.format(kind="General", version="3"),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "lgpl-2.1": _GNU_NOTICE.format(kind="Lesser General", version="2.1"),
    "lgpl-3.0": _GNU_NOTICE.format(kind="Lesser General", version="3"),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}
NOTICES = tuple(
    Template(label, text, min_similarity=0.8) for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = (*BASE_PHRASES, *MORE_PHRASES, *NOTICES)
