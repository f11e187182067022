-- City lookup: upper-cased names and typed measures, state code dropped.
WITH dim_city AS (
  SELECT upper(city) AS City, upper(state) AS State,
    CAST(trunc(TRY_CAST(foreign_born AS DOUBLE)) AS INTEGER) AS "Foreign-born", race AS Race,
    CAST(trunc(TRY_CAST(count AS DOUBLE)) AS INTEGER) AS Count,
    TRY_CAST(median_age AS DOUBLE) AS Median_Age,
    CAST(trunc(TRY_CAST(male_population AS DOUBLE)) AS INTEGER) AS Male_Population,
    CAST(trunc(TRY_CAST(female_population AS DOUBLE)) AS INTEGER) AS Female_Population,
    CAST(trunc(TRY_CAST(total_population AS DOUBLE)) AS INTEGER) AS Total_Population,
    CAST(trunc(TRY_CAST(number_of_veterans AS DOUBLE)) AS INTEGER) AS Number_of_Veterans,
    TRY_CAST(average_household_size AS DOUBLE) AS Average_Household_Size
  FROM city_demographics
)
SELECT * FROM dim_city
