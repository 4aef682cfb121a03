"""Generate deterministic synthetic staff data of any size for load tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from sluicebox.functions.draws import DeterministicRandom
from sluicebox.functions.numbers import clamp
from sluicebox.plans.people.model import MIN_WORKING_AGE

# Sample values for synthetic records. Female last names append "а" to the listed form.
FEMALE_NAMES = (
    "Алла Валерия Вера Галина Дарья Евгения Жанна Зоя Инна Ксения Лидия Любовь Марина Надежда "
    "Нина Оксана Полина Раиса Светлана Тамара"
).split()
MALE_NAMES = (
    "Антон Борис Вадим Глеб Денис Егор Захар Игорь Кирилл Леонид Максим Никита Олег Пётр Роман "
    "Семён Тимур Фёдор Юрий Ярослав"
).split()
LAST_NAMES = (
    "Агеев Блинов Ветров Громов Дроздов Ершов Жданов Зимин Исаев Котов Лапин Мухин Носов Озеров "
    "Панин Рябов Сомов Титов Уваров Фомин Хромов Цветков Чижов Шилов Щукин"
).split()
CITIES = (
    "Белозёрск Вологда Выборг Елец Иркутск Казань Калуга Курск Муром Омск Пермь Псков Рязань "
    "Самара Тверь Томск"
).split()
STREETS = "Береговая Вокзальная Заводская Кленовая Луговая Почтовая Речная Садовая Школьная".split()
OCCUPATIONS = (
    "Аналитик Бухгалтер Водитель Диспетчер Инженер Кладовщик Механик Юрист".split()
)
EDUCATION_LEVELS = "Школа Колледж Бакалавриат Магистратура Аспирантура".split()
DEPARTMENTS = "Бухгалтерия Закупки Кадры Логистика Производство Сбыт Сервис".split()


def generate_staff(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    """Generate staff records with IDs 1 to ``num_rows`` and age-dependent salary and experience.

    Every third record has a female name. Salary is 1200 per year of age plus an offset derived
    from the name.
    """
    rng = DeterministicRandom(col("id"), seed)
    last_name = rng.choice("last name", LAST_NAMES)
    female_name = _join_words(
        rng.choice("first name", FEMALE_NAMES), concat(last_name, lit("а"))
    )
    male_name = _join_words(rng.choice("first name", MALE_NAMES), last_name)
    name = when(col("id") % 3 == 0, female_name).otherwise(male_name).alias("name")
    people = spark.range(1, num_rows + 1).select(
        "id", name, rng.integer("age", 18, 65).alias("age")
    )
    age = col("age")
    offset = DeterministicRandom(col("name"), seed).integer("offset", -5_000, 9_999)
    street = _join_words(
        lit("ул."), rng.choice("street", STREETS), rng.integer("house", 1, 300)
    )
    return people.withColumns(
        {
            "salary": clamp(age * 1_200 + offset, 30_000, 150_000),
            "occupations": rng.choice("occupation", OCCUPATIONS),
            "address": _join_words(rng.choice("city", CITIES), street),
            "education_level": rng.choice("education", EDUCATION_LEVELS),
            "department": rng.choice("department", DEPARTMENTS),
            "experience_years": rng.integer("experience", 1, age - MIN_WORKING_AGE),
        }
    )


def _join_words(*parts: Column) -> Column:
    return concat_ws(" ", *parts)
