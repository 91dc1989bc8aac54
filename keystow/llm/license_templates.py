"""Notice templates and identifying phrases for common public licences."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One sentence of a licence notice. A block gets at most one label per family."""

    label: str
    family: str
    text: str


# Maps phrases to licence labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The full names of the GNU licences and the Creative Commons variants.
_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Short-form notices and opening sentences of the standard headers for the remaining licences.
_NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "CC0 1.0 Universal",
    ),
    "all-rights-reserved": ("All rights reserved",),
}

TEMPLATES = (
    *(
        Template(label, label, text)
        for label, texts in _NOTICES.items()
        for text in texts
    ),
    *(
        Template(label, "gnu", text)
        for label, name in _GNU_NAMES.items()
        for text in (
            f"Licensed under the {name}",
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation",
            f"SPDX-License-Identifier: {label}",
        )
    ),
    *(
        Template(label, "creative-commons", text)
        for label, name in _CREATIVE_COMMONS_NAMES.items()
        for text in (f"Licensed under {label}", f"Creative Commons {name} License")
    ),
)
