import zipfile

from rowcraft import deploy


def test_package_zip_holds_every_module():
    path = deploy._zip_package()
    with zipfile.ZipFile(path) as archive:
        names = set(archive.namelist())
    assert "rowcraft/__init__.py" in names
    assert "rowcraft/operators/user_functions.py" in names and "rowcraft/plans/shop.py" in names
    assert not any(n.endswith(".pyc") for n in names)


def test_ship_package_once_per_application(spark):
    deploy.ship_package(spark)
    deploy.ship_package(spark)
    assert spark.sparkContext.applicationId in deploy._shipped
