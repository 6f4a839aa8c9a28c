"""Standard notices of common public licenses, used as templates for the license scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Maps each SPDX identifier to the one-line statements and opening paragraphs used to declare that license.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'The ASF licenses this file to you under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "Proprietary": ("All rights reserved.",),
    **{
        identifier: (
            f"This work is licensed under the {name}, version {version}.",
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
            f"Software Foundation, either version {version} of the License",
        )
        for identifier, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": (
            f"Licensed under CC {code} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
    },
}


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return `NOTICES` as a DataFrame with columns `(license, text)`."""
    rows = [
        struct(lit(name), lit(text))
        for name, notices in NOTICES.items()
        for text in notices
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .toDF("license", "text")
    )
