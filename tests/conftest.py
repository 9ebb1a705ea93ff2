import tempfile

import pytest

from costlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="costlens-test-")
    s = local_session(4, "costlens-tests", **{"spark.checkpoint.dir": work})
    yield s
    s.stop()
